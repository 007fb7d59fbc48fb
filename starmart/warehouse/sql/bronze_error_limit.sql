SELECT file_name, source_table, count(*) AS data_lines, count(reason) AS bad_lines,
    if(bad_lines > 10, 'refused', 'loaded') AS status,
    if(bad_lines > 10, 0, data_lines - bad_lines) AS rows_loaded
FROM {validated_lines} GROUP BY file_name, source_table
