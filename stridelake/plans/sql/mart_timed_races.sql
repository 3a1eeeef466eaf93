SELECT result_id, athlete_performance, event_name, year_of_event, event_number_of_finishers, event_start_date,
    event_end_date, athlete_year_of_birth, athlete_gender, athlete_country_code, athlete_age_category, country_name
FROM {{star_join}}
WHERE event_unit_type = 'h'
