SELECT c.*, d.bdate, d.gen, l.cntry,
    if(c.cst_gndr = 'n/a', ifnull(d.gen, 'n/a'), c.cst_gndr) AS gender
FROM {silver_customers} c
LEFT JOIN {silver_demographics} d ON lower(rtrim(d.cid, ' ')) = lower(rtrim(c.cst_key, ' '))
LEFT JOIN {silver_locations} l ON lower(rtrim(l.cid, ' ')) = lower(rtrim(c.cst_key, ' '))
