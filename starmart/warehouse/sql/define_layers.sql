WITH sizes(source_table, row_count) AS (
    SELECT 'crm_cust_info', count(*) FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
)
SELECT 'bronze' AS layer, source_table AS table_name, column_names, row_count AS rows_after_rerun,
    0::BIGINT AS rows_after_reset
FROM {bronze_columns} JOIN sizes USING (source_table)
UNION ALL
SELECT 'silver', source_table,
    replace(column_names, 'prd_id,', 'prd_id,cat_id,') || ',dwh_create_date', 0, 0
FROM {bronze_columns}
