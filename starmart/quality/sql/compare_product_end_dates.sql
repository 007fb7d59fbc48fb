SELECT * EXCLUDE (prd_cost, prd_line, next_start), next_start - INTERVAL 1 DAY AS rebuilt_end_dt
FROM {versions_with_next_start}
