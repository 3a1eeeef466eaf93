WITH yearly_best AS (
    SELECT event_name, event_distance_km, athlete_gender, year_of_event, finish_seconds, athlete_id
    FROM {{measured_results}}
    WHERE event_name <> '' AND event_distance_km IS NOT NULL AND athlete_gender IS NOT NULL
        AND finish_seconds IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_name, event_distance_km, athlete_gender, year_of_event
        ORDER BY finish_seconds, athlete_id NULLS LAST
    )
)
SELECT *,
    min(finish_seconds) OVER (
        PARTITION BY event_name, event_distance_km, athlete_gender
        ORDER BY year_of_event ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_record_seconds
FROM yearly_best
QUALIFY previous_record_seconds IS NULL OR finish_seconds < previous_record_seconds
