SELECT athlete_id, athlete_year_of_birth, athlete_gender, athlete_country_code, athlete_age_category
FROM {{silver_results}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY athlete_id
    ORDER BY year_of_event DESC, athlete_year_of_birth DESC NULLS LAST, athlete_gender DESC NULLS LAST,
        athlete_country_code DESC NULLS LAST, athlete_age_category DESC NULLS LAST
)
