SELECT time_bucket(INTERVAL 6 HOUR, delivered_at) - to_hours(earlier) AS window_start,
    count(*) AS line_count,
    count(*) FILTER (sls_order_dt < 10000000) AS bad_dates,
    count(*) FILTER (sls_order_dt > least(sls_ship_dt, sls_due_dt)) AS misordered_dates,
    count(*) FILTER ((sls_sales >= 0 AND sls_quantity >= 0 AND sls_price >= 0) IS NOT TRUE)
        AS bad_measures
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM crm_sales_feed) GROUP BY 1
