SELECT early.*, gold_rows, gold_amount
FROM (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS bronze_rows,
        ifnull(sum(raw_amount), 0)::BIGINT AS bronze_amount,
        ifnull(sum(sls_sales), 0)::BIGINT AS silver_amount,
        count(*) FILTER (raw_amount IS DISTINCT FROM sls_sales) AS amounts_repaired,
        count(*) FILTER (raw_price IS DISTINCT FROM sls_price) AS prices_repaired
    FROM {sales_with_raw_measures} GROUP BY 1
) early
JOIN (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS gold_rows,
        ifnull(sum(sales_amount), 0)::BIGINT AS gold_amount
    FROM {fact_sales} GROUP BY 1
) gold ON gold.order_month IS NOT DISTINCT FROM early.order_month
