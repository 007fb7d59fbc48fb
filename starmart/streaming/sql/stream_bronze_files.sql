SELECT file_name, source_table, count(*) - count(reason) AS rows_loaded,
    count(reason) AS rows_rejected
FROM {validated_lines} GROUP BY 1, 2
