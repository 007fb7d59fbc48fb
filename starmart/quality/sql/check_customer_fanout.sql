SELECT cst_id, count(*) AS row_count FROM {matched_customers} GROUP BY ALL HAVING row_count > 1
