SELECT
    if(d.cid ILIKE 'nas%', trim(substr(d.cid, 4), ' '), d.cid) AS cid,
    if(d.bdate <= DATE '2025-01-01', d.bdate, NULL) AS bdate,
    coalesce(genders.label, 'n/a') AS gen,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_cust_az12 d
LEFT JOIN (VALUES ('f', 'Female'), ('female', 'Female'), ('m', 'Male'), ('male', 'Male'))
    genders(code, label) ON genders.code = lower(trim(d.gen, ' '))
