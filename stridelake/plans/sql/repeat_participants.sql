SELECT event_id, athlete_id, count(*) AS amount
FROM {{fct_results}}
GROUP BY ALL
HAVING count(*) > 1
ORDER BY 3 DESC, 1, 2 NULLS LAST
LIMIT 10
