SELECT athlete_id, count(*) AS results, count(DISTINCT athlete_year_of_birth) AS birth_years,
    count(DISTINCT athlete_gender) AS genders, count(DISTINCT athlete_country_code) AS countries
FROM {{silver_results}}
WHERE athlete_id IS NOT NULL
GROUP BY 1
HAVING greatest(birth_years, genders, countries) > 1
