SELECT order_number, p.product_number, c.customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price, c.customer_id, c.country, c.gender, c.marital_status,
    c.birthdate,
    p.product_key, p.product_name, p.category, p.subcategory, p.product_line, p.cost
FROM {silver_sales}
    s(order_number, sold, buyer, order_date, shipping_date, due_date, sales_amount, quantity, price)
LEFT JOIN {dim_products} p ON lower(rtrim(p.product_number, ' ')) = lower(rtrim(s.sold, ' '))
LEFT JOIN {dim_customers} c ON c.customer_id = s.buyer
