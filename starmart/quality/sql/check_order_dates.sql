SELECT sls_ord_num, sls_prd_key, nullif(sls_order_dt, 0) AS raw_order_dt,
    NULL::DATE AS parsed_order_dt
FROM crm_sales_details WHERE sls_order_dt < 10000000
