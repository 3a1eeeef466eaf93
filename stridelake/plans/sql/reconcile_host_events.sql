SELECT 'silver_results' AS table_name, count(DISTINCT event_name) AS event_names
FROM {{silver_results}}
WHERE host_country_code = 'SWE'
UNION ALL SELECT 'dim_events', count(DISTINCT event_name) FROM {{dim_events}} WHERE host_country_code = 'SWE'
UNION ALL SELECT 'mart_host_country_races', count(DISTINCT event_name) FROM {{mart_host_country_races}}
