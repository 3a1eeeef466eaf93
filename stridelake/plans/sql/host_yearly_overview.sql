SELECT year_of_event, count(DISTINCT event_name) AS event_names, count(*) AS results,
    count(DISTINCT athlete_id) AS athletes,
    count(*) FILTER (athlete_gender = 'W') / nullif(count(athlete_gender), 0) AS women_share,
    count(*) FILTER (athlete_country_code <> 'SWE') / nullif(count(athlete_country_code), 0) AS visitor_share,
    avg(year_of_event - athlete_year_of_birth) AS avg_age
FROM {{host_results}}
GROUP BY 1
