WITH header_fields AS (
    SELECT source_file, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS header
    FROM {{split_lines}}
    WHERE is_header
), named AS (
    SELECT *,
        regexp_replace(regexp_replace(replace(lower(header), 'ß', 'ss'), '[ /]+', '_', 'g'), '[^a-z0-9_]', '', 'g')
            AS column_name
    FROM header_fields
)
SELECT *, count(*) OVER (PARTITION BY source_file, column_name) > 1 AS collides,
    CASE
        WHEN column_name = 'event_distance_length' THEN 'event_distance'
        WHEN column_name = 'athlete_country' THEN 'athlete_country_code'
        WHEN column_name NOT IN ('athlete_club', '_rescued_data', 'ingestion_timestamp', 'source_file') THEN column_name
    END AS conformed_name
FROM named
