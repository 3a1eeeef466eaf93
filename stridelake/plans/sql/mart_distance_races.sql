SELECT result_id, athlete_performance, event_name, event_unit_type, event_start_date, event_end_date, year_of_event,
    event_number_of_finishers, athlete_id, athlete_gender, athlete_country_code, country_name, athlete_age_category,
    athlete_year_of_birth
FROM {{star_join}}
WHERE event_unit_type IN ('km', 'mi')
