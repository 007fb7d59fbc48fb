FROM (
    SELECT * EXCLUDE (dwh_create_date), concat_ws(',',
        if(sls_order_dt IS NULL, 'no_order_date', NULL),
        if(sls_order_dt > least(sls_ship_dt, sls_due_dt), 'date_order', NULL),
        if(ifnull(sls_sales, -1) < 0 OR sls_sales <> sls_quantity::BIGINT * sls_price,
            'bad_amount', NULL),
        if(lower(rtrim(sls_prd_key, ' '))
            IN (SELECT lower(rtrim(prd_key, ' ')) FROM {silver_products}),
            NULL, 'unknown_product'),
        if(sls_cust_id IN (SELECT cst_id FROM crm_cust_info), NULL, 'unknown_customer')
    ) AS reasons
    FROM {silver_sales}
)
WHERE reasons <> ''
