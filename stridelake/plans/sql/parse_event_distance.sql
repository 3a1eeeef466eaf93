SELECT athlete_id, event_distance_length, event_unit_type, event_distance_value, event_distance_km
FROM {{parsed_rows}}
