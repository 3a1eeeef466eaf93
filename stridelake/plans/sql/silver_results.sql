SELECT event_year AS year_of_event, clean_name AS event_name, event_number_of_finishers,
    clean_performance AS athlete_performance, athlete_country_code, birth_year AS athlete_year_of_birth,
    athlete_gender, athlete_age_category, athlete_average_speed, athlete_id, host_country_code, event_unit_type,
    event_distance_value, event_distance_km, event_start_date, event_end_date, event_id
FROM {{kept_copies}}
