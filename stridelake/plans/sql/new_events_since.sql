SELECT event_name FROM {{mart_host_country_races}}
EXCEPT
SELECT event_name FROM {{mart_host_country_races}} WHERE year_of_event < 2024
ORDER BY 1
