SELECT prd_id, count(*) AS row_count FROM crm_prd_info
GROUP BY prd_id HAVING row_count > 1 OR count(prd_id) = 0
