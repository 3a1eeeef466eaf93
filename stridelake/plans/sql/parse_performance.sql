SELECT event_id, athlete_id, athlete_performance, finish_seconds, speed_kmh, covered_km FROM {{measured_results}}
