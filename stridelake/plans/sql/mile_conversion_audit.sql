SELECT event_id, event_name, event_distance_value, event_distance_km FROM {{dim_events}} WHERE event_unit_type = 'mi'
