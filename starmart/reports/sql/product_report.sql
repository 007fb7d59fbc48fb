SELECT product_key, product_number, product_name, category, count(product) AS line_count,
    count(DISTINCT order_number) AS order_count, count(DISTINCT buyer) AS customer_count,
    ifnull(sum(units), 0)::BIGINT AS quantity, ifnull(sum(amount), 0)::BIGINT AS revenue,
    max(day) AS last_order_date, revenue / nullif(quantity, 0) AS avg_price
FROM {dim_products} LEFT JOIN {order_lines} ON product = lower(rtrim(product_number, ' '))
GROUP BY 1, 2, 3, 4
