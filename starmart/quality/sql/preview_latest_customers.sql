SELECT * EXCLUDE (flag_last) FROM {rank_customer_records} WHERE flag_last = 1
