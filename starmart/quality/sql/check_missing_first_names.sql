FROM crm_cust_info WHERE cst_firstname IS NULL
