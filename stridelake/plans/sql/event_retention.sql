WITH starts AS (
    SELECT DISTINCT event_name, year_of_event, athlete_id,
        year_of_event = min(year_of_event) OVER (PARTITION BY event_name, athlete_id) AS is_new
    FROM {{silver_results}}
    WHERE event_name <> '' AND athlete_id IS NOT NULL
), editions AS (
    SELECT event_name, year_of_event,
        lead(year_of_event) OVER (PARTITION BY event_name ORDER BY year_of_event) AS next_year
    FROM starts
    GROUP BY 1, 2
)
SELECT editions.event_name, editions.year_of_event, count(*) AS athletes, count(*) FILTER (starts.is_new) AS newcomers,
    next_year, if(next_year IS NULL, NULL, count(again.athlete_id)) AS returned, returned / athletes AS return_rate
FROM editions
JOIN starts USING (event_name, year_of_event)
LEFT JOIN starts AS again
    ON again.event_name = starts.event_name AND again.athlete_id = starts.athlete_id AND again.year_of_event = next_year
GROUP BY editions.event_name, editions.year_of_event, next_year
