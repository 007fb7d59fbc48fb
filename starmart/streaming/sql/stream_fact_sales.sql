SELECT order_number, p.product_number, c.customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price, delivered_at
FROM {cleaned_feed}
    s(order_number, sold, buyer, order_date, shipping_date, due_date, sales_amount, quantity, price)
LEFT JOIN {dim_products} p ON lower(rtrim(p.product_number, ' ')) = lower(rtrim(s.sold, ' '))
LEFT JOIN {dim_customers} c ON c.customer_id = s.buyer
