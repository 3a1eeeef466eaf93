-- The valid rows, numbered in order of arrival among the copies of their result.
SELECT *,
    row_number() OVER (
        copies_of_result ORDER BY delivery, ingestion_timestamp,
            year_of_event NULLS LAST, event_dates NULLS LAST, event_name NULLS LAST,
            event_distance_length NULLS LAST, event_number_of_finishers NULLS LAST, athlete_performance NULLS LAST,
            athlete_club NULLS LAST, athlete_country NULLS LAST, athlete_year_of_birth NULLS LAST,
            athlete_gender NULLS LAST, athlete_age_category NULLS LAST, athlete_average_speed NULLS LAST, source_file
    ) AS copy_no,
    count(*) OVER copies_of_result AS copies
FROM {{parsed_rows}}
WHERE is_valid
WINDOW copies_of_result AS (PARTITION BY event_id, athlete_id, clean_performance)
