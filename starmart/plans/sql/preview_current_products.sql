FROM (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenace, prd_cost, prd_line,
        prd_start_dt
    FROM (FROM {silver_products} WHERE prd_end_dt IS NULL)
    LEFT JOIN erp_px_cat_g1v2 ON lower(rtrim(id, ' ')) = lower(rtrim(cat_id, ' '))
) members(product_id, product_number, product_name, category_id, category, subcategory, maintenace,
    cost, product_line, start_date)
