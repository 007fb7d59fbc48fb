WITH items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM {basket_items}
)
SELECT *, pair_orders / orders_a AS confidence,
    pair_orders * (SELECT count(DISTINCT order_number) FROM items) / (orders_a * orders_b) AS lift
FROM (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM items a JOIN items b ON a.order_number = b.order_number AND a.product < b.product
    GROUP BY ALL HAVING pair_orders >= 3
)
