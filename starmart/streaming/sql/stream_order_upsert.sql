FROM (
    SELECT lower(rtrim(sls_ord_num, ' ')) AS order_number,
        count(DISTINCT delivered_at) AS delivery_count,
        min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
    FROM crm_sales_feed GROUP BY 1
)
JOIN (
    SELECT lower(rtrim(sls_ord_num, ' ')) AS order_number, count(*) AS line_count,
        ifnull(sum(sls_quantity), 0)::BIGINT AS quantity,
        ifnull(sum(sls_sales), 0)::BIGINT AS revenue
    FROM {latest_deliveries} GROUP BY 1
) USING (order_number)
