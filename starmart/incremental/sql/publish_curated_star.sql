WITH lines AS MATERIALIZED (FROM {merge_sales_orders}),
customers AS MATERIALIZED (
    FROM {merged_dim_customers}
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
),
customer_keys AS (
    SELECT id, row_number() OVER (ORDER BY min(load), id) AS lasting_key
    FROM (
        SELECT 1 AS load, cst_id AS id FROM crm_cust_info
        UNION SELECT 1, sls_cust_id FROM crm_sales_details
        UNION SELECT 2, customer_id FROM customers
        UNION SELECT 2, sls_cust_id FROM lines
    )
    WHERE id IS NOT NULL GROUP BY id
),
products AS MATERIALIZED (
    SELECT *, lower(rtrim(product_number, ' ')) AS number
    FROM (SELECT 1 AS load, * FROM {dim_products} UNION ALL SELECT 2, * FROM {merged_dim_products})
    WHERE number IS NOT NULL
    QUALIFY product_key = max(product_key) OVER (PARTITION BY load, number)
),
product_keys AS (
    SELECT number, row_number() OVER (ORDER BY min((load, product_key))) AS lasting_key
    FROM products GROUP BY number
)
SELECT sls_ord_num AS order_number, pk.lasting_key AS product_key, ck.lasting_key AS customer_key,
    sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
    sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price, ck.id AS customer_id,
    c.customer_id IS NULL AS is_placeholder, country, product_number, category
FROM lines
JOIN products p ON p.load = 2 AND p.number = lower(rtrim(sls_prd_key, ' '))
JOIN product_keys pk ON pk.number = p.number
JOIN customer_keys ck ON ck.id = sls_cust_id
LEFT JOIN customers c ON c.customer_id = sls_cust_id
WHERE sls_order_dt <= ifnull(least(sls_ship_dt, sls_due_dt), sls_order_dt) AND sls_sales >= 0
    AND sls_sales = ifnull(sls_quantity::BIGINT * sls_price, sls_sales)
