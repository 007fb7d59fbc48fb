SELECT u.*, n.cst_id IS NOT NULL AS resolved, n.cst_key AS customer_number,
    n.cst_firstname AS first_name, n.cst_lastname AS last_name
FROM (
    SELECT sls_cust_id AS customer_id, count(*) AS line_count,
        ifnull(sum(sls_sales), 0)::BIGINT AS revenue, min(sls_order_dt) AS first_order_date
    FROM {silver_sales} ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
    WHERE sls_cust_id IS NOT NULL GROUP BY 1
) u
LEFT JOIN {next_customers} n ON n.cst_id = u.customer_id
