SELECT cst_id AS customer_id, count(buyer) AS line_count,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT product) AS product_count, ifnull(sum(units), 0)::BIGINT AS quantity,
    ifnull(sum(amount), 0)::BIGINT AS revenue, min(day) AS first_order_date,
    max(day) AS last_order_date, (DATE '2025-01-01' - max(day))::INTEGER AS recency_days,
    revenue / nullif(order_count, 0) AS avg_order_value
FROM {silver_customers} LEFT JOIN {order_lines} ON buyer = cst_id
GROUP BY cst_id
