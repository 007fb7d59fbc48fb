SELECT * REPLACE (
    if(s.sls_order_dt BETWEEN 10000000 AND 99999999,
        try_strptime(s.sls_order_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
    if(s.sls_ship_dt BETWEEN 10000000 AND 99999999,
        try_strptime(s.sls_ship_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
    if(s.sls_due_dt BETWEEN 10000000 AND 99999999,
        try_strptime(s.sls_due_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS sls_due_dt,
    if(s.sls_quantity IS NULL OR s.sls_price IS NULL,
        if(s.sls_sales > 0, s.sls_sales, NULL),
        s.sls_quantity * abs(s.sls_price::BIGINT))::BIGINT AS sls_sales,
    if(s.sls_price > 0, s.sls_price,
        s.sls_sales // nullif(abs(s.sls_quantity::BIGINT), 0))::INTEGER AS sls_price
), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM crm_sales_details s
