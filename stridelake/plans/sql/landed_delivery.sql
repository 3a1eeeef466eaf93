-- The lines of all landed files, as one load.
SELECT *, 0 AS ingestion_timestamp, 1 AS delivery FROM {{bronze_results_ingest}}
