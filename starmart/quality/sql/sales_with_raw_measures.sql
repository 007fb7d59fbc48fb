WITH noted AS (SELECT *, sls_sales AS raw_amount, sls_price AS raw_price FROM crm_sales_details)
FROM (WITH crm_sales_details AS (FROM noted) FROM {silver_sales})
