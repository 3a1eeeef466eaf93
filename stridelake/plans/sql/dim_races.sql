SELECT sha256(concat_ws('_', event_id, event_unit_type, event_distance_value)) AS race_id, event_id, event_unit_type,
    event_distance_value, event_name, year_of_event, event_distance_km, event_start_date, event_end_date,
    host_country_code, (sum(count(*)) OVER race)::BIGINT AS results
FROM {{silver_results}}
GROUP BY 2, 3, 4, 5, 6, 7, 8, 9, 10
WINDOW race AS (PARTITION BY event_id, event_unit_type, event_distance_value)
QUALIFY 1 = row_number() OVER (
    race ORDER BY count(*) DESC, event_name DESC NULLS LAST, year_of_event DESC, event_distance_km DESC NULLS LAST,
        event_start_date DESC NULLS LAST, event_end_date DESC NULLS LAST, host_country_code DESC NULLS LAST
)
