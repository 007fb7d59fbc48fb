SELECT lower(rtrim(sls_ord_num, ' ')) AS order_number,
    if(count(DISTINCT sls_cust_id) = 1, any_value(sls_cust_id), NULL) AS customer_id,
    min(sls_order_dt) AS order_date, max(sls_ship_dt) AS shipping_date,
    count(*) AS line_count, count(*) FILTER (sls_ship_dt > sls_due_dt) AS late_lines,
    ifnull(sum(sls_quantity), 0)::BIGINT AS quantity,
    ifnull(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM {silver_sales}
WHERE sls_ord_num IS NOT NULL
GROUP BY 1
