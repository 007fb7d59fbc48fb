WITH RECURSIVE items AS MATERIALIZED (FROM {basket_items}),
occurrences(order_number, products, order_count) AS (
    SELECT order_number, [product], count(*) OVER (PARTITION BY product) FROM items
    UNION ALL
    SELECT order_number, products || [product],
        count(*) OVER (PARTITION BY products, product) AS held
    FROM occurrences JOIN items USING (order_number)
    WHERE product > products[-1] AND len(products) < 4
    QUALIFY held >= 3 AND held * 10000 >= (SELECT count(DISTINCT order_number) FROM items)
)
SELECT DISTINCT products[1] AS product_1, products[2] AS product_2, products[3] AS product_3,
    products[4] AS product_4, len(products)::INTEGER AS set_size, order_count
FROM occurrences WHERE len(products) > 1
