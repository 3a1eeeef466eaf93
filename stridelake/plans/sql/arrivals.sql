-- The raw results, as a single delivery.
SELECT *, 1 AS delivery FROM race_results
