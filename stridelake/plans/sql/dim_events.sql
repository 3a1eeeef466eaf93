SELECT DISTINCT ON (event_id) event_id, event_unit_type, event_name, event_start_date, event_end_date, year_of_event,
    event_number_of_finishers, event_distance_value, event_distance_km, host_country_code
FROM {{silver_results}}
ORDER BY ALL DESC NULLS LAST
