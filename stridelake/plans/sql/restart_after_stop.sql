SELECT sha256(concat_ws('_', event_id, athlete_id, clean_performance)) AS result_id, event_id, athlete_id,
    clean_performance AS athlete_performance, athlete_average_speed, delivery
FROM {{kept_copies over two_deliveries}}
