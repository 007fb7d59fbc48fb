WITH merged AS {merged_raw_products}
SELECT * EXCLUDE (dwh_create_date) FROM (WITH crm_prd_info AS (FROM merged) FROM {silver_products})
