SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date,
    sls_sales AS sales_amount, sls_cust_id AS customer_id, version AS customer_version,
    cst_key AS customer_number, cst_marital_status AS marital_status, cst_gndr AS gender
FROM {silver_sales}
LEFT JOIN {customer_history}
    ON cst_id = sls_cust_id
    AND sls_order_dt BETWEEN valid_from AND ifnull(valid_to, DATE '9999-12-31')
