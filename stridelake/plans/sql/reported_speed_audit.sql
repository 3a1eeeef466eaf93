WITH judged AS (
    SELECT event_id,
        CASE
            WHEN athlete_average_speed IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(athlete_average_speed, '\d{1,9}(\.\d{1,9})?') THEN 'unreadable'
            WHEN abs(athlete_average_speed::DECIMAL(30, 9) - derived_speed) <= 0.05 THEN 'agreeing'
            ELSE 'differing'
        END AS verdict
    FROM {{clock_speeds}}
    WHERE derived_speed IS NOT NULL
)
SELECT event_id, count(*) AS results, count(*) FILTER (verdict = 'missing') AS missing,
    count(*) FILTER (verdict = 'unreadable') AS unreadable, count(*) FILTER (verdict = 'agreeing') AS agreeing,
    count(*) FILTER (verdict = 'differing') AS differing
FROM judged
GROUP BY 1
