SELECT *, count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, column_name, value FROM crm_cust_info
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (cst_gndr, cst_marital_status))
    UNION ALL SELECT 'bronze', 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'bronze', 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'bronze', 'erp_loc_a101', column_name, value FROM erp_loc_a101
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (cid, cntry))
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', column_name, value FROM erp_px_cat_g1v2
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, cat, subcat, maintenace))
    UNION ALL SELECT 'silver', 'erp_cust_az12', 'gen', gen FROM {silver_demographics}
    UNION ALL SELECT 'silver', 'erp_loc_a101', column_name, value FROM {silver_locations}
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (cid, cntry))
)
GROUP BY ALL
