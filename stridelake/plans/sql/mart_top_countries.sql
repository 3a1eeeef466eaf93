SELECT athlete_country_code, event_unit_type, event_name, country_name, count(*) AS total_finishers
FROM {{star_join}}
WHERE athlete_country_code IS NOT NULL
GROUP BY ALL
ORDER BY total_finishers DESC
