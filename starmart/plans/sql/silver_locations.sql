SELECT
    translate(l.cid, '-', '') AS cid,
    coalesce(countries.label, l.cntry, 'n/a') AS cntry,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_loc_a101 l
LEFT JOIN (
    VALUES ('us', 'United States'), ('usa', 'United States'), ('united states', 'United States'),
        ('de', 'Germany'), ('', 'n/a')
) countries(code, label) ON countries.code = lower(trim(l.cntry, ' '))
