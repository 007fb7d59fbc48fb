SELECT sls_ord_num, sls_prd_key, sls_quantity, raw_price AS sls_price, raw_amount AS sls_sales,
    s.sls_sales AS sls_sales_new, s.sls_price AS sls_price_new
FROM {sales_with_raw_measures} s
WHERE (raw_amount >= 0 AND sls_quantity >= 0 AND raw_price >= 0) IS NOT TRUE
