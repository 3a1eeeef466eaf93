SELECT event_unit_type, event_name, athlete_gender, athlete_country_code, country_name, count(*) AS total_finishers,
    avg(year_of_event - athlete_year_of_birth) AS avg_age
FROM {{star_join}}
WHERE athlete_gender IS NOT NULL
GROUP BY ALL
ORDER BY total_finishers DESC
