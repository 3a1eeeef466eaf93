SELECT sha256(concat_ws('_', event_id, athlete_id, athlete_performance)) AS result_id, event_id, athlete_id,
    athlete_performance, athlete_average_speed
FROM {{silver_results}}
