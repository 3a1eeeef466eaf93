SELECT event_name, year_of_event, event_id, count(*) AS dimension_rows,
    count(DISTINCT event_id) OVER (PARTITION BY event_name, year_of_event) AS ids_in_year
FROM {{dim_events}}
GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST, 2
