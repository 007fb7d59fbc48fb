WITH crm_cust_info AS (FROM crm_cust_next)
SELECT * REPLACE (TIMESTAMP '2025-03-01' AS dwh_create_date) FROM {silver_customers}
