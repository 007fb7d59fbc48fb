WITH records AS (
    FROM {rank_customer_records}
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
    QUALIFY flag_last = min(flag_last) OVER (PARTITION BY cst_id, cst_create_date)
),
changes AS (
    FROM (
        SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
        FROM {tidy_records}
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER by_date)::INTEGER AS version, cst_key, cst_firstname,
    cst_lastname,
    cst_marital_status, cst_gndr, cst_create_date AS valid_from,
    lead(cst_create_date) OVER by_date - 1 AS valid_to
FROM changes WINDOW by_date AS (PARTITION BY cst_id ORDER BY cst_create_date)
