WITH judged AS (
    SELECT *, if(event_unit_type IN ('d', 'unknown'), 'unit', 'performance') AS reason
    FROM {{parsed_rows}}
    WHERE NOT is_valid
    UNION ALL BY NAME
    SELECT *,
        CASE
            WHEN copy_no > 1 THEN 'duplicate'
            WHEN event_year IS NULL OR event_year < 1900 THEN 'year'
            WHEN athlete_country_code IS NULL THEN 'country'
        END AS reason
    FROM {{numbered_copies}}
)
SELECT reason, source_file, year_of_event, event_name, event_distance_length, athlete_performance, athlete_country,
    athlete_id
FROM judged
WHERE reason IS NOT NULL
