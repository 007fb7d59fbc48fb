SELECT lower(rtrim(cat_id, ' ')) AS category_id, count(*) AS row_count
FROM {silver_products}
ANTI JOIN erp_px_cat_g1v2 ON lower(rtrim(id, ' ')) = lower(rtrim(cat_id, ' '))
WHERE cat_id IS NOT NULL
GROUP BY ALL
