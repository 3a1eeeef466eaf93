-- The silver rows with their performance as numbers.
WITH parts AS (
    SELECT *,
        regexp_extract(clean_performance, '^(?:(\d{1,4})d )?(\d{1,4}):([0-5]\d):([0-5]\d)$', ['d', 'h', 'm', 's']) AS t,
        regexp_extract(athlete_performance, '^(\d{1,6}(?:\.\d{1,3})?) *([kK][mM]|[mM][iI]) *$', ['amount', 'unit']) AS c
    FROM {{kept_copies}}
), measured AS (
    SELECT *,
        CASE WHEN event_unit_type IN ('km', 'mi') THEN
            nullif(
                ('0' || t.d)::BIGINT * 86400 + ('0' || t.h)::BIGINT * 3600
                + ('0' || t.m)::BIGINT * 60 + ('0' || t.s)::BIGINT,
                0
            )
        END AS finish_seconds,
        CASE WHEN event_unit_type = 'h' THEN
            nullif(round(('0' || c.amount)::DECIMAL(9, 3) * if(lower(c.unit) = 'mi', 1.60934, 1), 3), 0)::DECIMAL(12, 3)
        END AS covered_km
    FROM parts
)
SELECT event_id, athlete_id, clean_performance AS athlete_performance, clean_name AS event_name,
    event_year AS year_of_event, event_unit_type, event_distance_value, event_distance_km, athlete_gender,
    finish_seconds, nullif((event_distance_km * 3600)::DOUBLE / finish_seconds, 0) AS speed_kmh, covered_km
FROM measured
