SELECT 'erp_cust_az12' AS table_name, cid,
    if(cid ILIKE 'nas%', trim(substr(cid, 4), ' '), cid) AS cid_new, NULL::VARCHAR AS cntry
FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', cid, translate(cid, '-', ''), cntry FROM erp_loc_a101
