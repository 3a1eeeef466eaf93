-- The non-blank lines of the landed files, split into unquoted fields.
SELECT source_file, line_no, line_text, line_no = min(line_no) OVER (PARTITION BY source_file) AS is_header,
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM landing_lines
WHERE trim(line_text, ' ') <> ''
