SELECT event_unit_type, regexp_replace(athlete_performance, '\d+', '9', 'g') AS shape, count(*) AS row_count,
    min(athlete_performance) AS example
FROM {{parsed_rows}}
GROUP BY 1, 2
