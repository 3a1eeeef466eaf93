SELECT event_id, athlete_id, athlete_performance, event_unit_type, event_distance_value, athlete_gender,
    rank() OVER (race ORDER BY finish_seconds, covered_km DESC) AS overall_place,
    if(athlete_gender IS NULL, NULL, rank() OVER (gender ORDER BY finish_seconds, covered_km DESC)) AS gender_place,
    count(*) OVER race AS field_size
FROM {{measured_results}}
WHERE finish_seconds IS NOT NULL OR covered_km IS NOT NULL
WINDOW race AS (PARTITION BY event_id, event_unit_type, event_distance_value),
    gender AS (PARTITION BY event_id, event_unit_type, event_distance_value, athlete_gender)
