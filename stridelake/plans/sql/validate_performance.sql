SELECT athlete_id, event_unit_type, athlete_performance, if(is_valid, 'valid', 'invalid') AS performance_validity,
    if(is_valid, clean_performance, NULL) AS clean_performance
FROM {{parsed_rows}}
