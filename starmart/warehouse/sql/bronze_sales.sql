SELECT cells[1] AS sls_ord_num, cells[2] AS sls_prd_key,
    try_cast(cells[3] AS BIGINT) AS sls_cust_id, try_cast(cells[4] AS INTEGER) AS sls_order_dt,
    try_cast(cells[5] AS INTEGER) AS sls_ship_dt, try_cast(cells[6] AS INTEGER) AS sls_due_dt,
    try_cast(cells[7] AS INTEGER) AS sls_sales, try_cast(cells[8] AS INTEGER) AS sls_quantity,
    try_cast(cells[9] AS INTEGER) AS sls_price
FROM {validated_lines} WHERE source_table = 'crm_sales_details' AND reason IS NULL
