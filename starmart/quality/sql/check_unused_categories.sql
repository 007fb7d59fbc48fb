SELECT id FROM erp_px_cat_g1v2
WHERE lower(rtrim(id, ' ')) NOT IN (SELECT lower(rtrim(cat_id, ' ')) FROM {silver_products})
GROUP BY id
