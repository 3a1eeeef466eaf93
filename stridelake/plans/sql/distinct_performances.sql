SELECT DISTINCT athlete_performance FROM race_results ORDER BY 1 NULLS LAST LIMIT 100
