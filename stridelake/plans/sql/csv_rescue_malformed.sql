SELECT source_file, line.line_text AS rescued_line, len(head.fields)::INTEGER AS expected_fields,
    len(line.fields)::INTEGER AS found_fields
FROM {{split_lines}} AS line JOIN {{split_lines}} AS head USING (source_file)
WHERE head.is_header AND len(line.fields) <> len(head.fields)
