WITH seasons AS (
    SELECT DISTINCT ON (athlete_id, year_of_event) athlete_id, year_of_event, athlete_year_of_birth, athlete_gender,
        athlete_country_code, athlete_age_category
    FROM {{silver_results}}
    WHERE athlete_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), changes AS (
    SELECT *, [athlete_year_of_birth::VARCHAR, athlete_gender, athlete_country_code, athlete_age_category] AS state
    FROM seasons
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY athlete_id ORDER BY year_of_event)
)
SELECT athlete_id, (row_number() OVER career)::INTEGER AS version, year_of_event AS valid_from_year,
    lead(year_of_event) OVER career - 1 AS valid_to_year, athlete_year_of_birth, athlete_gender, athlete_country_code,
    athlete_age_category
FROM changes
WINDOW career AS (PARTITION BY athlete_id ORDER BY year_of_event)
