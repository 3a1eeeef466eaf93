WITH cells AS (
    SELECT source_file, column_no, column_name, inferred_type, line_no, nullif(fields[column_no], '') AS field,
        if(regexp_full_match(field, '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?'), TRY_CAST(field AS DOUBLE), NULL) AS number
    FROM {{csv_schema_inference}} LEFT JOIN (FROM {{split_lines}} WHERE NOT is_header) USING (source_file)
)
SELECT source_file, column_no, column_name, inferred_type, count(line_no) AS row_count,
    count(line_no) - count(field) AS null_count,
    least(null_count, 1) + CASE inferred_type
        WHEN 'string' THEN count(DISTINCT field)
        WHEN 'double' THEN count(DISTINCT number)
        ELSE count(DISTINCT TRY_CAST(field AS BIGINT))
    END AS distinct_count,
    min(field) FILTER (inferred_type = 'string') AS min_text, max(field) FILTER (inferred_type = 'string') AS max_text,
    min(number) AS min_number, max(number) AS max_number, avg(number) AS mean_number,
    stddev_samp(number) AS stddev_number
FROM cells
GROUP BY 1, 2, 3, 4
