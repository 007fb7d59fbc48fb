SELECT row_number() OVER (ORDER BY cntry) AS position, cntry FROM {silver_locations} GROUP BY cntry
