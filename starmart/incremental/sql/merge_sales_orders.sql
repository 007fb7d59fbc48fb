SELECT * EXCLUDE (dwh_create_date), NULL::TIMESTAMP AS delivered_at
FROM {silver_sales} s
ANTI JOIN crm_sales_feed f ON lower(rtrim(f.sls_ord_num, ' ')) = lower(rtrim(s.sls_ord_num, ' '))
UNION ALL FROM {latest_deliveries}
