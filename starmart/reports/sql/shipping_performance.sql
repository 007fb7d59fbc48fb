SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS line_count,
    count(*) FILTER (sls_ship_dt > sls_due_dt) AS late_lines, late_lines / line_count AS late_share,
    avg(days) AS avg_days,
    list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS p50_days,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_days
FROM (SELECT *, (sls_ship_dt - sls_order_dt)::INTEGER AS days FROM {silver_sales})
WHERE days >= 0 AND sls_due_dt IS NOT NULL GROUP BY 1
