WITH lines AS (
    SELECT *, min(order_month) OVER (PARTITION BY buyer) AS cohort_month
    FROM {order_lines} WHERE buyer IS NOT NULL AND day IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM lines GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT buyer) AS active_customers, ifnull(sum(amount), 0)::BIGINT AS revenue,
    active_customers / cohort_size AS retention
FROM lines JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
