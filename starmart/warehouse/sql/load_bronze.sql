SELECT source_table AS table_name,
    count(line_no) - count(reason) AS rows_loaded,
    count(reason) AS rows_rejected,
    ifnull(sum(len(cells) - list_count(cells)) FILTER (reason IS NULL), 0)::BIGINT AS null_values,
    'ok' AS status,
    NULL::VARCHAR AS error
FROM {bronze_columns} LEFT JOIN {validated_lines} USING (source_table)
GROUP BY source_table
