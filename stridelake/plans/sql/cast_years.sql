SELECT athlete_id, event_year AS year_of_event, athlete_year_of_birth AS raw_year_of_birth,
    birth_year AS athlete_year_of_birth
FROM {{parsed_rows}}
WHERE event_year >= 1900
