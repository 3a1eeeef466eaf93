-- One row per data line and column name of its file, with the value of the leftmost such field.
SELECT line.source_file, line.line_no, name.column_name, nullif(line.fields[name.column_no], '') AS field,
    if(len(line.fields) <> name.width, line.line_text, NULL) AS rescued_line
FROM {{split_lines}} AS line
JOIN (
    SELECT source_file, column_name, min(column_no) AS column_no,
        max(max(column_no)) OVER (PARTITION BY source_file) AS width
    FROM {{snake_case_headers}}
    GROUP BY 1, 2
) AS name USING (source_file)
WHERE NOT line.is_header
