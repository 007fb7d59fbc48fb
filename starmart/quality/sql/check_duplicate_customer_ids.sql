SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY ALL HAVING row_count > 1
