SELECT year(order_date)::INTEGER AS order_year, count(*) AS row_count,
    ifnull(sum(sales_amount), 0)::BIGINT AS revenue,
    count(DISTINCT customer_key) AS customers, count(DISTINCT product_number) AS products
FROM {fact_sales} GROUP BY 1
