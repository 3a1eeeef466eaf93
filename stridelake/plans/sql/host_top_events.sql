SELECT (row_number() OVER (ORDER BY count(*) DESC, event_name))::INTEGER AS place, event_name, count(*) AS results,
    count(DISTINCT athlete_id) AS athletes, count(DISTINCT year_of_event) AS editions,
    min(year_of_event) AS first_year, max(year_of_event) AS last_year
FROM {{host_results}}
GROUP BY event_name
ORDER BY place
LIMIT 10
