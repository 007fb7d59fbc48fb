WITH loaded AS MATERIALIZED (
    SELECT source_table, cells FROM {validated_lines} WHERE reason IS NULL
),
crm_cust_info(cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
    cst_create_date) AS (
    SELECT try_cast(cells[1] AS BIGINT), cells[2], cells[3], cells[4], cells[5], cells[6],
        try_cast(cells[7] AS DATE)
    FROM loaded WHERE source_table = 'crm_cust_info'
),
crm_prd_info(prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt) AS (
    SELECT try_cast(cells[1] AS BIGINT), cells[2], cells[3], try_cast(cells[4] AS INTEGER),
        cells[5],
        try_cast(cells[6] AS TIMESTAMP), try_cast(cells[7] AS TIMESTAMP)
    FROM loaded WHERE source_table = 'crm_prd_info'
),
crm_sales_details AS (FROM {bronze_sales}),
erp_cust_az12(cid, bdate, gen) AS (
    SELECT cells[1], try_cast(cells[2] AS DATE), cells[3]
    FROM loaded WHERE source_table = 'erp_cust_az12'
),
erp_loc_a101(cid, cntry) AS (
    SELECT cells[1], cells[2] FROM loaded WHERE source_table = 'erp_loc_a101'
),
erp_px_cat_g1v2(id, cat, subcat, maintenace) AS (
    SELECT cells[1], cells[2], cells[3], cells[4] FROM loaded WHERE source_table = 'erp_px_cat_g1v2'
)
SELECT order_number, product_number, customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price, country, gender, birthdate
FROM {flat_sales}
