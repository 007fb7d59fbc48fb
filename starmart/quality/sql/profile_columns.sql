WITH profiles(table_name) AS (
    SELECT 'crm_cust_info', *
        FROM (WITH profiled AS (FROM crm_cust_info) FROM {column_profiles})
    UNION ALL SELECT 'crm_prd_info', *
        FROM (WITH profiled AS (FROM crm_prd_info) FROM {column_profiles})
    UNION ALL SELECT 'crm_sales_details', *
        FROM (WITH profiled AS (FROM crm_sales_details) FROM {column_profiles})
    UNION ALL SELECT 'erp_cust_az12', *
        FROM (WITH profiled AS (FROM erp_cust_az12) FROM {column_profiles})
    UNION ALL SELECT 'erp_loc_a101', *
        FROM (WITH profiled AS (FROM erp_loc_a101) FROM {column_profiles})
    UNION ALL SELECT 'erp_px_cat_g1v2', *
        FROM (WITH profiled AS (FROM erp_px_cat_g1v2) FROM {column_profiles})
)
SELECT table_name, column_name, unnest(profile) FROM profiles
