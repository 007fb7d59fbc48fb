WITH lines AS (
    SELECT file_name, line_no, source_table, column_names, column_types,
        if(suffix(e.line_text, chr(13)), e.line_text[:-2], e.line_text) AS line_text
    FROM extract_lines e JOIN {bronze_columns} USING (source_table)
    WHERE line_no > 1
),
split AS (
    SELECT *, string_split(line_text, ',') AS fields, string_split(column_names, ',') AS names,
        string_split(column_types, ',') AS kinds
    FROM lines
),
cells AS (
    SELECT file_name, line_no, unnest(fields) AS field, unnest(names) AS name,
        unnest(kinds) AS kind,
        generate_subscripts(fields, 1) AS place
    FROM split WHERE len(fields) = len(names)
),
faults AS (
    SELECT file_name, line_no, arg_min(name, place) AS column_name,
        arg_min(if(kind = 'text', 'too_long', 'bad_value'), place) AS fault
    FROM (SELECT *, trim(field, ' ') AS bare FROM cells)
    WHERE NOT CASE
        WHEN kind = 'text' THEN length(field) <= 50
        WHEN bare = '' THEN true
        WHEN kind IN ('int', 'bigint') AND NOT regexp_full_match(bare, '[+-]?[0-9]+') THEN false
        WHEN kind = 'int' THEN try_cast(bare AS INTEGER) IS NOT NULL
        WHEN kind = 'bigint' THEN try_cast(bare AS BIGINT) IS NOT NULL
        WHEN kind = 'date' AND length(bare) > 10 THEN false
        ELSE regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND bare NOT LIKE '0000%' AND try_cast(left(bare, 10) AS DATE) IS NOT NULL
    END
    GROUP BY ALL
)
SELECT file_name, line_no, source_table,
    if(len(fields) = len(names), fault, 'field_count') AS reason,
    column_name, line_text,
    [nullif(if(kinds[i] = 'text', fields[i], trim(fields[i], ' ')), '')
        FOR i IN range(1, len(kinds) + 1)]
        AS cells
FROM split LEFT JOIN faults USING (file_name, line_no)
