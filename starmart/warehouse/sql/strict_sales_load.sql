FROM (
    SELECT *, concat_ws(',',
        if(list_bool_or([
            length(d::VARCHAR) = 8 AND (d < 0 OR try_strptime(d::VARCHAR, '%Y%m%d') IS NULL)
            FOR d IN [sls_order_dt, sls_ship_dt, sls_due_dt]
        ]), 'impossible_date', NULL),
        if(sls_quantity * abs(sls_price::BIGINT) NOT BETWEEN -2147483648 AND 2147483647,
            'overflow', NULL),
        if(sls_quantity = 0 AND sls_sales IS NOT NULL AND ifnull(sls_price, 0) <= 0,
            'division_by_zero', NULL)
    ) AS errors
    FROM crm_sales_details
)
WHERE errors <> ''
