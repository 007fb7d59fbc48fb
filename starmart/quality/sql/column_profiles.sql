UNPIVOT (
    SELECT struct_pack(
        row_count := count(*),
        null_count := count(*) - count(COLUMNS(*)),
        distinct_count := count(DISTINCT COLUMNS(*)),
        min_value := (min(COLUMNS(*))::VARCHAR)[:if(typeof(min(COLUMNS(*))) = 'TIMESTAMP', 19, -1)],
        max_value := (max(COLUMNS(*))::VARCHAR)[:if(typeof(max(COLUMNS(*))) = 'TIMESTAMP', 19, -1)],
        max_length :=
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))::INTEGER
    )
    FROM profiled
) ON COLUMNS(*) INTO NAME column_name VALUE profile
