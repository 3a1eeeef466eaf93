WITH centred AS (
    SELECT *,
        median(finish_seconds) OVER (PARTITION BY event_id, event_unit_type, event_distance_value) AS median_seconds
    FROM {{measured_results}}
    WHERE finish_seconds IS NOT NULL
)
SELECT event_id, athlete_id, athlete_performance, finish_seconds, median_seconds,
    median(abs(finish_seconds - median_seconds)) OVER race AS mad_seconds,
    if(finish_seconds < median_seconds, 'fast', 'slow') AS direction
FROM centred
WINDOW race AS (PARTITION BY event_id, event_unit_type, event_distance_value)
QUALIFY count(*) OVER race >= 10 AND mad_seconds > 0 AND abs(finish_seconds - median_seconds) > 5 * mad_seconds
