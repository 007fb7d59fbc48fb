SELECT lower(rtrim(sls_ord_num, ' ')) AS order_number, lower(rtrim(sls_prd_key, ' ')) AS product,
    sls_cust_id AS buyer, sls_order_dt AS day,
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    sls_quantity AS units, sls_sales AS amount
FROM {silver_sales}
