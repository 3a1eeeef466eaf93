WITH cells AS (
    SELECT source_file, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM {{split_lines}}
    WHERE NOT is_header
), fits AS (
    SELECT source_file, column_no, count(*) AS value_count,
        bool_and(regexp_full_match(field, '[+-]?\d+') AND TRY_CAST(field AS INTEGER) IS NOT NULL) AS is_int,
        bool_and(regexp_full_match(field, '[+-]?\d+') AND TRY_CAST(field AS BIGINT) IS NOT NULL) AS is_bigint,
        bool_and(regexp_full_match(field, '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?')) AS is_double
    FROM cells
    WHERE field <> ''
    GROUP BY 1, 2
)
SELECT source_file, column_no::INTEGER AS column_no, column_name,
    CASE WHEN is_int THEN 'int' WHEN is_bigint THEN 'bigint' WHEN is_double THEN 'double' ELSE 'string' END
        AS inferred_type,
    coalesce(value_count, 0) AS value_count
FROM {{snake_case_headers}} LEFT JOIN fits USING (source_file, column_no)
