SELECT DISTINCT event_distance_length FROM race_results ORDER BY 1 NULLS FIRST
