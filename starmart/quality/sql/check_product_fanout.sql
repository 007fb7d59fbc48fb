SELECT lower(rtrim(p.product_number, ' ')) AS product_number, count(*) AS row_count,
    count(*) > 2 AS over_two
FROM {dim_products} p GROUP BY 1 HAVING row_count > 1
