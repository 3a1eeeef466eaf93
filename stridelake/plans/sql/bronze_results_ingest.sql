WITH lines AS (
    SELECT source_file, rescued_line, map_from_entries(list((column_name, field))) AS named
    FROM {{bound_fields}}
    GROUP BY source_file, line_no, rescued_line
)
SELECT named['year_of_event'] AS year_of_event,
    named['event_dates'] AS event_dates,
    named['event_name'] AS event_name,
    named['event_distance_length'] AS event_distance_length,
    named['event_number_of_finishers'] AS event_number_of_finishers,
    named['athlete_performance'] AS athlete_performance,
    named['athlete_club'] AS athlete_club,
    named['athlete_country'] AS athlete_country,
    named['athlete_year_of_birth'] AS athlete_year_of_birth,
    named['athlete_gender'] AS athlete_gender,
    named['athlete_age_category'] AS athlete_age_category,
    named['athlete_average_speed'] AS athlete_average_speed,
    named['athlete_id'] AS athlete_id,
    rescued_line,
    source_file
FROM lines
