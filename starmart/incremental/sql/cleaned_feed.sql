WITH crm_sales_details AS (FROM crm_sales_feed)
SELECT * EXCLUDE (dwh_create_date) FROM {silver_sales}
