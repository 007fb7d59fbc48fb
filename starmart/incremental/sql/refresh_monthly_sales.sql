SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
    lower(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS line_count,
    ifnull(sum(sls_quantity), 0)::BIGINT AS quantity, ifnull(sum(sls_sales), 0)::BIGINT AS revenue
FROM {merge_sales_orders} GROUP BY 1, 2
