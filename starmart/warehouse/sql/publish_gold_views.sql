SELECT 'before' AS stage, * FROM {view_state}
UNION ALL SELECT 'after', * FROM (WITH crm_cust_info AS (FROM crm_cust_next) FROM {view_state})
