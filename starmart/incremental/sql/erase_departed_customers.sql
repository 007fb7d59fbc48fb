WITH departed AS (
    SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
    EXCEPT SELECT cst_id FROM crm_cust_next
),
kept_customers AS MATERIALIZED (FROM crm_cust_info ANTI JOIN departed USING (cst_id)),
given_up AS (
    SELECT lower(rtrim(cst_key, ' ')) AS number FROM crm_cust_info
    EXCEPT SELECT lower(rtrim(cst_key, ' ')) FROM kept_customers
),
kept_demographics AS MATERIALIZED (
    FROM erp_cust_az12 ANTI JOIN given_up
        ON number = lower(rtrim(if(cid ILIKE 'nas%', trim(substr(cid, 4), ' '), cid), ' '))
),
kept_locations AS MATERIALIZED (
    FROM erp_loc_a101 ANTI JOIN given_up ON number = lower(rtrim(replace(cid, '-', ''), ' '))
),
kept_sales AS MATERIALIZED (
    SELECT s.* REPLACE (nullif(sls_cust_id, cst_id) AS sls_cust_id)
    FROM crm_sales_details s LEFT JOIN departed ON sls_cust_id = cst_id
)
SELECT layer, table_name, a.row_count AS rows_before, b.row_count AS rows_after, b.anonymous_rows
FROM {layer_counts} a
JOIN (
    WITH crm_cust_info AS (FROM kept_customers), crm_sales_details AS (FROM kept_sales),
        erp_cust_az12 AS (FROM kept_demographics), erp_loc_a101 AS (FROM kept_locations)
    FROM {layer_counts}
) b USING (layer, table_name)
