SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT buyer AS customer_id, (DATE '2025-01-01' - max(day))::INTEGER AS recency_days,
        count(DISTINCT order_number) AS frequency, ifnull(sum(amount), 0)::BIGINT AS monetary
    FROM {order_lines} WHERE buyer IS NOT NULL AND day IS NOT NULL GROUP BY 1
)
