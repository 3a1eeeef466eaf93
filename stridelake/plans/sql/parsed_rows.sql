-- Every raw row, with all that cleaning reads from it. Unlike DuckDB, Unicode upper-cases 'ß' to 'SS'.
WITH parts AS (
    SELECT *,
        trim(regexp_extract(event_name, '(?s)^(.*?)\(', 1), ' ') AS clean_name,
        upper(replace(regexp_extract(event_name, '(?s)\((.*?)\)', 1), 'ß', 'SS')) AS host_country_code,
        coalesce(list_filter(['km', 'mi', 'h', 'd'], lambda u: contains(lower(event_distance_length), u))[1], 'unknown')
            AS event_unit_type,
        TRY_CAST(regexp_extract(event_distance_length, '\d+(\.\d+)?') AS FLOAT)::DOUBLE AS label_number,
        nullif(left(regexp_extract(event_dates, '^(\d+)\.', 1), 2), '') AS first_day,
        nullif(left(regexp_extract(event_dates, '-(\d+)\.', 1), 2), '') AS day_after_dash,
        nullif(regexp_extract(event_dates, '\.(\d\d)\.', 1), '') AS first_month,
        nullif(nullif(regexp_extract(event_dates, '\d{4}$'), ''), '0000') AS last_year,
        trim(regexp_replace(athlete_performance, '[ \t\n\v\f\r]*(h|km|mi)$', ''), ' ') AS clean_performance,
        TRY_CAST(regexp_extract(trim(year_of_event, ' '), '^([+-]?\d{1,9})(\.\d*)?$', 1) AS INTEGER) AS event_year,
        TRY_CAST(regexp_extract(trim(athlete_year_of_birth, ' '), '^([+-]?\d{1,9})(\.\d*)?$', 1) AS INTEGER)
            AS birth_year,
        upper(replace(trim(athlete_country, ' '), 'ß', 'SS')) AS written_country
    FROM {{arrivals}}
)
SELECT *,
    sha256(concat_ws('_', clean_name, year_of_event)) AS event_id,
    coalesce(
        event_unit_type IN ('km', 'mi') AND contains(athlete_performance, ':')
        OR event_unit_type = 'h' AND regexp_matches(lower(athlete_performance), 'km|mi'),
        false
    ) AS is_valid,
    TRY_CAST(label_number::VARCHAR AS DECIMAL(10, 1)) AS event_distance_value,
    TRY_CAST(
        (CASE event_unit_type WHEN 'km' THEN label_number WHEN 'mi' THEN label_number * 1.60934::DOUBLE END)::VARCHAR
        AS DECIMAL(10, 1)
    ) AS event_distance_km,
    TRY_CAST(last_year || '-' || first_month || '-' || first_day AS DATE) AS event_start_date,
    TRY_CAST(
        last_year || '-' || first_month || '-' || if(contains(event_dates, '-'), day_after_dash, first_day) AS DATE
    ) AS event_end_date,
    CASE written_country
        WHEN 'XXX' THEN NULL WHEN 'ACT' THEN NULL
        WHEN 'DAN' THEN 'DEN' WHEN 'IRE' THEN 'IRL' WHEN 'GRB' THEN 'GBR' WHEN 'SVE' THEN 'SWE' WHEN 'MAD' THEN 'MDG'
        ELSE written_country
    END AS athlete_country_code
FROM parts
