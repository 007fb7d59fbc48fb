FROM crm_prd_info ANTI JOIN crm_prd_changes USING (prd_id)
UNION ALL SELECT DISTINCT * FROM crm_prd_changes WHERE prd_id IS NOT NULL
