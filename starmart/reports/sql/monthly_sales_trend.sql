WITH lines AS (FROM {order_lines} WHERE day IS NOT NULL),
months AS (
    SELECT order_month, count(DISTINCT order_number) AS order_count,
        ifnull(sum(amount), 0)::BIGINT AS revenue
    FROM (
        SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
        FROM lines
    ) calendar(order_month)
    LEFT JOIN lines USING (order_month)
    GROUP BY 1
)
SELECT m.*,
    (sum(m.revenue) OVER (PARTITION BY year(m.order_month) ORDER BY m.order_month))::BIGINT
        AS ytd_revenue,
    p.revenue AS prior_year_revenue,
    if(p.revenue > 0, (m.revenue - p.revenue) / p.revenue, NULL) AS growth
FROM months m LEFT JOIN months p ON p.order_month = m.order_month - INTERVAL 12 MONTH
