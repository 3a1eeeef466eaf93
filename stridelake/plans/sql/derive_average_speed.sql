SELECT event_id, athlete_id, athlete_performance, event_distance_km, derived_speed FROM {{clock_speeds}}
