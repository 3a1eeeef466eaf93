WITH copies AS (
    SELECT *,
        [year_of_event, event_dates, event_name, event_distance_length, event_number_of_finishers,
            athlete_performance, athlete_club, athlete_country, athlete_year_of_birth, athlete_gender,
            athlete_age_category, athlete_average_speed] AS fields
    FROM {{numbered_copies over two_deliveries}}
), compared AS (
    SELECT kept.event_id, kept.athlete_id, kept.clean_performance AS athlete_performance,
        unnest(['year_of_event', 'event_dates', 'event_name', 'event_distance_length', 'event_number_of_finishers',
            'athlete_performance', 'athlete_club', 'athlete_country', 'athlete_year_of_birth', 'athlete_gender',
            'athlete_age_category', 'athlete_average_speed']) AS column_name,
        unnest(kept.fields) AS kept_value, unnest(later.fields) AS edited_value,
        later.delivery, later.ingestion_timestamp, later.source_file
    FROM copies AS kept
    JOIN copies AS later
        ON later.event_id = kept.event_id AND later.clean_performance = kept.clean_performance
        AND later.athlete_id IS NOT DISTINCT FROM kept.athlete_id
    WHERE kept.copy_no = 1 AND (later.delivery > kept.delivery OR later.ingestion_timestamp > kept.ingestion_timestamp)
)
SELECT event_id, athlete_id, athlete_performance, column_name, kept_value, edited_value,
    last(source_file ORDER BY delivery, ingestion_timestamp, source_file) AS latest_file
FROM compared WHERE kept_value IS DISTINCT FROM edited_value
GROUP BY ALL
