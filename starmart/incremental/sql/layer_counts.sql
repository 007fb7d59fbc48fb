WITH raw(table_name, row_count, anonymous_rows) AS (
    SELECT 'crm_prd_info', count(*), NULL::BIGINT FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', count(*), count(*) - count(sls_cust_id)
        FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', count(*), NULL FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', count(*), NULL FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*), NULL FROM erp_px_cat_g1v2
)
SELECT unnest(['bronze', 'silver']) AS layer, * FROM raw
UNION ALL SELECT 'bronze', 'crm_cust_info', count(*), NULL FROM crm_cust_info
UNION ALL SELECT 'silver', 'crm_cust_info', count(*), NULL FROM {silver_customers}
UNION ALL SELECT 'gold', 'dim_customers', count(*), NULL FROM {dim_customers}
UNION ALL SELECT 'gold', 'dim_products', count(*), NULL FROM {dim_products}
UNION ALL SELECT 'gold', 'fact_sales', count(*), count(*) - count(customer_key) FROM {fact_sales}
