FROM crm_cust_next UNION ALL FROM crm_cust_info ANTI JOIN crm_cust_next USING (cst_id)
