SELECT (SELECT count(*) FROM stored) AS rows_written,
    count(*) FILTER (value IS NULL OR value = 'n/a') AS unknown_values
FROM (SELECT COLUMNS(*)::VARCHAR FROM stored) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
