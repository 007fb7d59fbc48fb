WITH stored AS (FROM {silver_customers}), sent AS (FROM {next_customers}),
compared AS (
    SELECT cst_id, concat_ws(',',
        if(a.cst_key IS DISTINCT FROM b.cst_key, 'cst_key', NULL),
        if(a.cst_firstname IS DISTINCT FROM b.cst_firstname, 'cst_firstname', NULL),
        if(a.cst_lastname IS DISTINCT FROM b.cst_lastname, 'cst_lastname', NULL),
        if(a.cst_marital_status <> b.cst_marital_status, 'cst_marital_status', NULL),
        if(a.cst_gndr <> b.cst_gndr, 'cst_gndr', NULL),
        if(a.cst_create_date IS DISTINCT FROM b.cst_create_date, 'cst_create_date', NULL)
    ) AS changes
    FROM stored a JOIN sent b USING (cst_id)
)
SELECT sent.*, 'updated' AS action, changes AS changed_columns
FROM sent JOIN compared USING (cst_id) WHERE changes <> ''
UNION ALL SELECT stored.*, 'unchanged', NULL FROM stored JOIN compared USING (cst_id)
    WHERE changes = ''
UNION ALL SELECT *, 'inserted', NULL FROM sent ANTI JOIN stored USING (cst_id)
UNION ALL SELECT *, 'missing', NULL FROM stored ANTI JOIN sent USING (cst_id)
