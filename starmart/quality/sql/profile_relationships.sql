WITH links(link, child_table, child_column, parent_table, parent_column) AS (
    VALUES (1, 'crm_sales_details', 'sls_cust_id', 'crm_cust_info', 'cst_id'),
        (2, 'crm_sales_details', 'sls_prd_key', 'crm_prd_info', 'prd_key'),
        (3, 'crm_cust_info', 'cst_key', 'erp_cust_az12', 'cid'),
        (4, 'crm_cust_info', 'cst_key', 'erp_loc_a101', 'cid'),
        (5, 'crm_prd_info', 'cat_id', 'erp_px_cat_g1v2', 'id')
),
children(link, key) AS (
    SELECT 1, sls_cust_id::VARCHAR FROM {silver_sales}
    UNION ALL SELECT 2, sls_prd_key FROM {silver_sales}
    UNION ALL SELECT unnest([3, 4]), cst_key FROM {silver_customers}
    UNION ALL SELECT 5, cat_id FROM {silver_products}
),
parents(link, key) AS (
    SELECT 1, cst_id::VARCHAR FROM {silver_customers}
    UNION ALL SELECT 2, prd_key FROM {silver_products}
    UNION ALL SELECT 3, cid FROM {silver_demographics}
    UNION ALL SELECT 4, cid FROM {silver_locations}
    UNION ALL SELECT 5, id FROM {silver_categories}
),
tested AS (
    SELECT c.link, c.key,
        EXISTS (FROM parents p WHERE p.link = c.link AND p.key = c.key) AS is_exact,
        EXISTS (
            FROM parents p
            WHERE p.link = c.link AND lower(rtrim(p.key, ' ')) = lower(rtrim(c.key, ' '))
        ) AS is_known
    FROM children c
)
SELECT child_table, child_column, parent_table, parent_column,
    count(is_known) AS row_count,
    count(is_known) - count(key) AS null_keys,
    count(*) FILTER (is_exact) AS exact_matches,
    count(*) FILTER (is_known AND NOT is_exact) AS loose_matches,
    count(key) FILTER (NOT is_known) AS orphans
FROM links LEFT JOIN tested USING (link)
GROUP BY ALL
