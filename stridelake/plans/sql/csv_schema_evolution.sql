WITH origins AS (
    SELECT column_name, min(source_file) AS first_file, count(DISTINCT source_file) AS file_count
    FROM {{snake_case_headers}}
    WHERE column_name <> ''
    GROUP BY 1
), fills AS (
    SELECT column_name, count(field) AS n FROM {{bound_fields}} GROUP BY 1
)
SELECT origins.*, coalesce(n, 0) AS filled_rows,
    (SELECT count(*) FROM {{split_lines}} WHERE NOT is_header) - coalesce(n, 0) AS null_rows
FROM origins LEFT JOIN fills USING (column_name)
