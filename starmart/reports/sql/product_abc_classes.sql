SELECT product_number, revenue, position, through / everything AS cumulative_share,
    CASE WHEN 100 * (through - revenue) < 80 * everything THEN 'A'
        WHEN 100 * (through - revenue) < 95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS through,
        sum(revenue) OVER () AS everything
    FROM (
        SELECT product AS product_number, sum(amount)::BIGINT AS revenue FROM {order_lines}
        WHERE product IN (SELECT lower(rtrim(prd_key, ' ')) FROM {silver_products})
        GROUP BY 1 HAVING revenue > 0
    )
    WINDOW best AS (ORDER BY revenue DESC, product_number)
)
