SELECT * REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP(['s', 'm'], ['Single', 'Married'])[lower(trim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP(['f', 'm'], ['Female', 'Male'])[lower(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
)
FROM records
