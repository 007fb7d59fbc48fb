SELECT order_number, p.product_number, c.customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price, c.customer_id, c.country, c.gender, c.marital_status,
    c.birthdate, p.product_key, p.product_name, p.category, p.subcategory, p.product_line, p.cost,
    delivered_at
FROM {merge_sales_orders}
    s(order_number, sold, buyer, order_date, shipping_date, due_date, sales_amount, quantity, price)
LEFT JOIN {merged_dim_products} p ON lower(rtrim(p.product_number, ' ')) = lower(rtrim(sold, ' '))
LEFT JOIN {merged_dim_customers} c ON c.customer_id = buyer
