WITH visits AS (
    SELECT DISTINCT buyer, day FROM {order_lines} WHERE buyer IS NOT NULL AND day IS NOT NULL
),
calendar(calendar_date) AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE FROM visits
)
SELECT calendar_date, count(DISTINCT buyer) FILTER (day = calendar_date) AS active_1d,
    count(DISTINCT buyer) FILTER (day > calendar_date - 7) AS active_7d,
    count(DISTINCT buyer) AS active_30d
FROM calendar LEFT JOIN visits ON day BETWEEN calendar_date - 29 AND calendar_date GROUP BY 1
