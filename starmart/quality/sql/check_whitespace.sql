SELECT table_name, column_name, value,
    CASE WHEN value NOT LIKE '% ' THEN 'leading' WHEN value NOT LIKE ' %' THEN 'trailing'
        ELSE 'both' END AS side,
    count(*) AS row_count
FROM (
    SELECT 'crm_cust_info' AS table_name, column_name, value
    FROM crm_cust_info UNPIVOT (value FOR column_name IN (cst_firstname, cst_lastname))
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', column_name, value
    FROM crm_sales_details UNPIVOT (value FOR column_name IN (sls_ord_num, sls_prd_key))
    UNION ALL SELECT 'erp_px_cat_g1v2', column_name, value
    FROM erp_px_cat_g1v2 UNPIVOT (value FOR column_name IN (id, cat, subcat, maintenace))
)
WHERE value LIKE ' %' OR value LIKE '% '
GROUP BY ALL
