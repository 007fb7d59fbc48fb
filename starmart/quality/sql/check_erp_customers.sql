SELECT cid, cid_new FROM {map_erp_keys}
WHERE table_name = 'erp_cust_az12'
    AND lower(rtrim(cid_new, ' '))
        NOT IN (SELECT lower(rtrim(cst_key, ' ')) FROM {silver_customers})
