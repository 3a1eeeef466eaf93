SELECT year_of_event, count(DISTINCT event_name) AS event_names
FROM {{mart_host_country_races}}
GROUP BY 1
ORDER BY 1 DESC
LIMIT 10
