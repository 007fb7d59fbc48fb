SELECT grouping(order_month) = 0 AS by_month, grouping(country) = 0 AS by_country,
    grouping(category) = 0 AS by_category, order_month, country, category, count(*) AS line_count,
    ifnull(sum(units), 0)::BIGINT AS quantity, ifnull(sum(amount), 0)::BIGINT AS revenue,
    count(DISTINCT order_number) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT date_trunc('month', order_date)::DATE, lower(rtrim(country, ' ')),
        lower(rtrim(category, ' ')), lower(rtrim(order_number, ' ')), customer_id, quantity,
        sales_amount
    FROM {flat_sales}
) lines(order_month, country, category, order_number, customer_id, units, amount)
GROUP BY CUBE (order_month, country, category) HAVING line_count > 0
