SELECT *, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM (
    WITH records AS (
        SELECT * EXCLUDE (flag_last) FROM {rank_customer_records}
        WHERE flag_last = 1 AND cst_id IS NOT NULL
    )
    FROM {tidy_records}
)
