WITH earlier AS (SELECT DISTINCT cst_id, true AS known FROM crm_cust_info WHERE cst_id IS NOT NULL),
later AS (
    SELECT cst_id, row_number() OVER (ORDER BY cst_id) AS renumbered_key
    FROM crm_cust_next WHERE cst_id IS NOT NULL GROUP BY cst_id
)
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY known NULLS LAST, cst_id) AS customer_key,
    CASE WHEN known IS NULL THEN 'new' WHEN renumbered_key IS NULL THEN 'gone' ELSE 'kept' END
        AS status,
    renumbered_key
FROM earlier FULL JOIN later USING (cst_id)
