WITH fact AS MATERIALIZED (FROM {fact_sales})
SELECT check_name, findings::BIGINT AS findings, findings = 0 AS passed
FROM (
    SELECT 'customer_fanout', count(*) FROM {check_customer_fanout}
    UNION ALL SELECT 'product_fanout', count(*) FROM {check_product_fanout}
    UNION ALL SELECT 'gender_conflict', ifnull(sum(row_count), 0) FROM {profile_gender_sources}
        WHERE crm_gender || erp_gender IN ('FemaleMale', 'MaleFemale')
    UNION ALL SELECT 'product_without_category', count(*) FROM {dim_products} WHERE category IS NULL
    UNION ALL SELECT 'fact_without_product', count(*) FROM fact WHERE product_number IS NULL
    UNION ALL SELECT 'fact_without_customer', count(*) FROM fact WHERE customer_key IS NULL
    UNION ALL SELECT 'fact_extra_rows', count(*) - (SELECT count(*) FROM crm_sales_details)
        FROM fact
) results(check_name, findings)
