SELECT table_name, column_name, value, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status, ['s', 'm'] FROM crm_cust_info
    UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, ['f', 'm'] FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, ['m', 'r', 's', 't'] FROM crm_prd_info
    UNION ALL SELECT 'erp_cust_az12', 'gen', gen, ['f', 'female', 'm', 'male'] FROM erp_cust_az12
) codes(table_name, column_name, value, known)
WHERE trim(value, ' ') != '' AND NOT list_contains(known, lower(trim(value, ' ')))
GROUP BY ALL
