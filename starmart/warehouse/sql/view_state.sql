SELECT 'dim_customers' AS view_name, count(*) AS row_count,
    count(*) - count(country) AS unmatched_rows, max(customer_key) AS max_key
FROM {dim_customers}
UNION ALL
SELECT 'dim_products', count(*), count(*) - count(category), max(product_key) FROM {dim_products}
UNION ALL
SELECT 'fact_sales', count(*), count(*) - count(customer_key), max(customer_key) FROM {fact_sales}
