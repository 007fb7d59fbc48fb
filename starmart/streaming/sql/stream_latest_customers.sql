WITH arrived AS (FROM crm_cust_info UNION ALL FROM crm_cust_next)
SELECT * EXCLUDE (dwh_create_date)
FROM (WITH crm_cust_info AS (FROM arrived) FROM {silver_customers})
