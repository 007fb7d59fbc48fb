SELECT DISTINCT order_number, product FROM {order_lines}
WHERE order_number IS NOT NULL AND product IS NOT NULL
