FROM crm_sales_details
WHERE lower(rtrim(sls_prd_key, ' ')) NOT IN (
    SELECT lower(rtrim(substr(prd_key, 7), ' ')) FROM crm_prd_info
)
