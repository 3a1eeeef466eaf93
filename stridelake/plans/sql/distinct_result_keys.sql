-- Every valid result key, with the least of its files, as when all rows arrive in one batch.
SELECT event_id, athlete_id, clean_performance AS athlete_performance, min(source_file) AS source_file
FROM {{parsed_rows}}
WHERE is_valid
GROUP BY 1, 2, 3
