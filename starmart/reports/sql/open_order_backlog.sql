WITH lines AS (FROM {silver_sales} WHERE sls_ship_dt > sls_order_dt),
days AS (
    SELECT unnest(generate_series(min(sls_order_dt), DATE '2025-01-01', INTERVAL 1 DAY))::DATE
        AS day
    FROM lines
)
SELECT day AS snapshot_date, count(sls_order_dt) AS open_lines,
    count(DISTINCT lower(rtrim(sls_ord_num, ' '))) AS open_orders,
    ifnull(sum(sls_sales), 0)::BIGINT AS open_amount,
    count(*) FILTER (day > sls_due_dt) AS overdue_lines,
    ifnull(sum(sls_sales) FILTER (day > sls_due_dt), 0)::BIGINT AS overdue_amount,
    min(sls_order_dt) AS oldest_order_date
FROM days LEFT JOIN lines ON sls_order_dt <= day AND day < sls_ship_dt
GROUP BY day
