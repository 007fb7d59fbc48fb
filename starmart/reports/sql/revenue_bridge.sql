WITH sold AS (
    SELECT lower(rtrim(sls_prd_key, ' ')) AS product, year(sls_order_dt)::INTEGER AS order_year,
        sum(sls_quantity) AS units, sum(sls_sales) AS amount
    FROM {silver_sales}
    WHERE sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_sales IS NOT NULL
        AND sls_quantity > 0
    GROUP BY ALL
),
categories AS (
    SELECT lower(rtrim(product_number, ' ')) AS product,
        min(lower(rtrim(category, ' '))) AS category
    FROM {dim_products} GROUP BY ALL
),
compared AS (
    SELECT order_year, category, b.amount AS earlier, a.amount AS later,
        (a.units - b.units) * b.amount // b.units AS volume
    FROM sold a
    FULL JOIN (SELECT * REPLACE (order_year + 1 AS order_year) FROM sold) b
        USING (product, order_year)
    LEFT JOIN categories USING (product)
)
SELECT order_year, category,
    ifnull(sum(earlier), 0)::BIGINT AS prior_revenue,
    ifnull(sum(later), 0)::BIGINT AS revenue,
    ifnull(sum(volume), 0)::BIGINT AS volume_effect,
    ifnull(sum(later - earlier - volume), 0)::BIGINT AS price_effect,
    ifnull(sum(later) FILTER (earlier IS NULL), 0)::BIGINT AS new_revenue,
    ifnull(sum(earlier) FILTER (later IS NULL), 0)::BIGINT AS lost_revenue
FROM compared
WHERE order_year > (SELECT min(order_year) FROM sold)
    AND order_year <= (SELECT max(order_year) FROM sold)
GROUP BY ALL
