SELECT * EXCLUDE (dwh_create_date) FROM {silver_sales}
WHERE sls_sales < 0 OR sls_sales <> sls_quantity::BIGINT * sls_price
