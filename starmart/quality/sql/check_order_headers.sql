SELECT lower(rtrim(sls_ord_num, ' ')) AS order_number, count(*) AS line_count,
    concat_ws(',',
        if(count(DISTINCT [sls_ord_num]) > 1, 'sls_ord_num', NULL),
        if(count(DISTINCT [sls_cust_id]) > 1, 'sls_cust_id', NULL),
        if(count(DISTINCT [sls_order_dt]) > 1, 'sls_order_dt', NULL),
        if(count(DISTINCT [sls_due_dt]) > 1, 'sls_due_dt', NULL)
    ) AS conflicts
FROM {silver_sales}
WHERE sls_ord_num IS NOT NULL
GROUP BY 1
HAVING conflicts != ''
