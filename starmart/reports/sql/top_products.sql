SELECT order_year, category,
    (row_number() OVER (
        PARTITION BY order_year, category ORDER BY revenue DESC, product_number
    ))::INTEGER
        AS position,
    product_number, revenue, quantity
FROM (
    SELECT year(order_date)::INTEGER, lower(rtrim(category, ' ')),
        lower(rtrim(product_number, ' ')),
        ifnull(sum(sales_amount), 0)::BIGINT, ifnull(sum(quantity), 0)::BIGINT
    FROM {flat_sales} WHERE order_date IS NOT NULL AND product_number IS NOT NULL GROUP BY 1, 2, 3
) totals(order_year, category, product_number, revenue, quantity)
QUALIFY position <= 5
