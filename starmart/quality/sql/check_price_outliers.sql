SELECT sls_ord_num, sls_prd_key, sls_price,
    median(sls_price::DOUBLE) OVER (PARTITION BY lower(rtrim(sls_prd_key, ' '))) AS median_price
FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL AND sls_price > 0
QUALIFY sls_price > 5 * median_price OR 5 * sls_price::BIGINT < median_price
