SELECT replace(event_unit_type, 'unknown', 'Unknown') AS event_unit_type, count(*) AS row_count
FROM {{parsed_rows}}
GROUP BY 1
ORDER BY 1
