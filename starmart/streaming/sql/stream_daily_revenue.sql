SELECT sls_order_dt AS order_date, count(*) AS line_count,
    ifnull(sum(sls_sales), 0)::BIGINT AS revenue
FROM {latest_deliveries} GROUP BY 1
