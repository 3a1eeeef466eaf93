-- One row per raw row and source column. A column of an empty table has one row that is not present.
WITH names AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS column_no
    FROM (
        SELECT ['year_of_event', 'event_dates', 'event_name', 'event_distance_length', 'event_number_of_finishers',
            'athlete_performance', 'athlete_club', 'athlete_country', 'athlete_year_of_birth', 'athlete_gender',
            'athlete_age_category', 'athlete_average_speed', 'athlete_id'] AS names
    )
), cells AS (
    SELECT column_name, cell, true AS present
    FROM (SELECT * EXCLUDE (source_file, ingestion_timestamp) FROM race_results)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT * FROM names LEFT JOIN cells USING (column_name)
