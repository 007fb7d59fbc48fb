SELECT *, findings = 0 AS passed
FROM (
    SELECT 'check_duplicate_customer_ids', count(*) FROM {check_duplicate_customer_ids}
    UNION ALL SELECT 'check_product_ids', count(*) FROM {check_product_ids}
    UNION ALL SELECT 'check_missing_first_names', count(*) FROM {check_missing_first_names}
    UNION ALL SELECT 'check_whitespace', count(*) FROM {check_whitespace}
    UNION ALL SELECT 'check_product_cost', count(*) FROM {check_product_cost}
    UNION ALL SELECT 'check_validity_order', count(*) FROM {check_validity_order}
    UNION ALL SELECT 'check_birthdates', count(*) FROM {check_birthdates}
    UNION ALL SELECT 'check_sales_products', count(*) FROM {check_sales_products}
    UNION ALL SELECT 'check_sales_customers', count(*) FROM {check_sales_customers}
    UNION ALL SELECT 'check_erp_customers', count(*) FROM {check_erp_customers}
    UNION ALL SELECT 'check_unused_categories', count(*) FROM {check_unused_categories}
    UNION ALL SELECT 'check_order_dates', count(*) FROM {check_order_dates}
    UNION ALL SELECT 'check_date_order', count(*) FROM {check_date_order}
    UNION ALL SELECT 'check_measures', count(*) FROM {check_measures}
    UNION ALL SELECT 'check_amount_identity', count(*) FROM {check_amount_identity}
) results(check_name, findings)
