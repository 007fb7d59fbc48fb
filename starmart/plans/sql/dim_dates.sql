WITH years AS (
    SELECT DISTINCT year(unnest([sls_order_dt, sls_ship_dt, sls_due_dt])) AS used
    FROM {silver_sales}
),
days AS (
    SELECT unnest(
        generate_series(make_date(used, 1, 1), make_date(used, 12, 31), INTERVAL 1 DAY)
    )::DATE AS day
    FROM years
)
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS calendar_date,
    year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
    date_trunc('week', day)::DATE AS week_start, week(day)::INTEGER AS week_number,
    isodow(day)::INTEGER AS day_of_week, dayname(day) IN ('Saturday', 'Sunday') AS is_weekend
FROM days
