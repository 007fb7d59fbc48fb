WITH merged AS {merged_raw_customers}
FROM (WITH crm_cust_info AS (FROM merged) FROM {dim_customers})
