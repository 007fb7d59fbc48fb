SELECT table_name, rows_after_rerun AS rows_read, rows_written, unknown_values, 'ok' AS status,
    NULL::VARCHAR AS error
FROM (
    SELECT 'crm_cust_info', *
        FROM (WITH stored AS {silver_customers} FROM {stored_counts})
    UNION ALL SELECT 'crm_prd_info', *
        FROM (WITH stored AS {silver_products} FROM {stored_counts})
    UNION ALL SELECT 'crm_sales_details', *
        FROM (WITH stored AS {silver_sales} FROM {stored_counts})
    UNION ALL SELECT 'erp_cust_az12', *
        FROM (WITH stored AS {silver_demographics} FROM {stored_counts})
    UNION ALL SELECT 'erp_loc_a101', *
        FROM (WITH stored AS {silver_locations} FROM {stored_counts})
    UNION ALL SELECT 'erp_px_cat_g1v2', *
        FROM (WITH stored AS {silver_categories} FROM {stored_counts})
) counts(table_name)
JOIN (FROM {define_layers} WHERE layer = 'bronze') USING (table_name)
