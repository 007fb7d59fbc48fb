SELECT *, count(*) AS row_count FROM crm_sales_details GROUP BY ALL HAVING row_count > 1
