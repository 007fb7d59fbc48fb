FROM {cleaned_feed}
WHERE sls_ord_num IS NOT NULL
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY lower(rtrim(sls_ord_num, ' ')))
