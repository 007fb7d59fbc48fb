WITH merged AS {merged_raw_products}
FROM (WITH crm_prd_info AS (FROM merged) FROM {dim_products})
