-- The raw results, followed by the late ones.
SELECT *, 1 AS delivery FROM race_results
UNION ALL BY NAME
SELECT *, 2 AS delivery FROM late_results
