SELECT cst_gndr AS crm_gender, gen AS erp_gender, gender AS resolved_gender, count(*) AS row_count
FROM {matched_customers} GROUP BY ALL
