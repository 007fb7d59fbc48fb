SELECT
    v.prd_id,
    translate(left(v.prd_key, 5), '-', '_') AS cat_id,
    substr(v.prd_key, 7) AS prd_key,
    v.prd_nm,
    coalesce(v.prd_cost, 0) AS prd_cost,
    coalesce(lines.label, 'n/a') AS prd_line,
    v.prd_start_dt::DATE AS prd_start_dt,
    v.next_start::DATE - 1 AS prd_end_dt,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM {versions_with_next_start} v
LEFT JOIN (VALUES ('m', 'Mountain'), ('r', 'Road'), ('s', 'Other Sales'), ('t', 'Touring'))
    lines(code, label) ON lines.code = lower(trim(v.prd_line, ' '))
