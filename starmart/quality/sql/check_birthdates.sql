SELECT layer, bdate, if(year(bdate) < 1924, 'too_old', 'future') AS problem, count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, bdate FROM erp_cust_az12
    UNION ALL SELECT 'silver', bdate FROM {silver_demographics}
)
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-01-01'
GROUP BY ALL
