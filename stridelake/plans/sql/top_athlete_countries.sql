SELECT athlete_country, count(*) AS row_count FROM race_results GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
