SELECT * EXCLUDE (ingestion_timestamp)
FROM (SELECT ingestion_timestamp, * EXCLUDE (ingestion_timestamp) FROM race_results ORDER BY ALL NULLS LAST LIMIT 10)
