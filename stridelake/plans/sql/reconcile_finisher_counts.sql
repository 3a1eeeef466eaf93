SELECT event_id, event_unit_type, event_distance_value, count(*) AS results,
    max(TRY_CAST(regexp_extract(event_number_of_finishers, '^\d{1,9}$') AS BIGINT)) AS declared,
    declared - results AS missing
FROM {{silver_results}}
GROUP BY 1, 2, 3
