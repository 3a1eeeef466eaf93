-- Silver with the speed that follows from distance and time, rounded in whole numbers to be exact.
WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(athlete_performance, '\d{1,9}:\d{1,9}:\d{1,9}') THEN
            TRY_CAST(split_part(athlete_performance, ':', 1) AS BIGINT) * 3600
            + TRY_CAST(split_part(athlete_performance, ':', 2) AS BIGINT) * 60
            + TRY_CAST(split_part(athlete_performance, ':', 3) AS BIGINT)
        END AS total_seconds
    FROM {{silver_results}}
)
SELECT *,
    ((((event_distance_km * 10)::BIGINT * 72000 + total_seconds) // nullif(2 * total_seconds, 0)) * 0.01)
        ::DECIMAL(18, 2) AS derived_speed
FROM timed
