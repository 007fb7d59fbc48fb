WITH people AS MATERIALIZED (
    SELECT DISTINCT cst_id, bdate, lower(cst_firstname || ' ' || cst_lastname) AS name
    FROM {matched_customers} WHERE cst_firstname <> '' AND cst_lastname <> ''
)
SELECT a.cst_id AS customer_id_a, b.cst_id AS customer_id_b, min(a.bdate) AS birthdate,
    min((a.name <> b.name)::INTEGER) AS name_distance
FROM people a JOIN people b ON a.bdate = b.bdate AND a.cst_id < b.cst_id
WHERE list_bool_or([
    left(a.name, i) = left(b.name, i) AND (
        substr(a.name, i + 2) IN (substr(b.name, i + 2), substr(b.name, i + 1))
        OR substr(a.name, i + 1) = substr(b.name, i + 2)
    )
    FOR i IN range(length(a.name) + 1)
])
GROUP BY 1, 2
