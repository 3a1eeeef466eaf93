-- Both deliveries without the largest file of the first.
SELECT * FROM {{two_deliveries}}
WHERE source_file IS DISTINCT FROM (SELECT source_file FROM race_results GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
