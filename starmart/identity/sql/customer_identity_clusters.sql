WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(lower(rtrim(cst_key, ' ')), '') AS number
    FROM crm_cust_info WHERE cst_id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.cst_id AS here, b.cst_id AS there FROM numbers a JOIN numbers b USING (number)
),
reached(customer_id, other) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION SELECT customer_id, there FROM reached JOIN links ON here = other
)
SELECT customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reached GROUP BY 1
