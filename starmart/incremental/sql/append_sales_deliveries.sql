SELECT delivered_at,
    CASE WHEN delivered_at IS NULL THEN 0 WHEN delivered_at < DATE '2025-02-01' THEN 1 ELSE 2 END
        AS run_no,
    count(*) AS row_count, ifnull(sum(sls_sales), 0)::BIGINT AS raw_amount
FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_feed)
GROUP BY delivered_at
