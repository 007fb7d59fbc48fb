SELECT order_number, product_number, customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price
FROM {flat_sales}
