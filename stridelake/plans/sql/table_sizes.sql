-- The row counts of the tables that grow with the results.
SELECT 'bronze' AS layer, 'raw_results' AS table_name, count(*) AS row_count FROM {{arrivals}}
UNION ALL SELECT 'silver', 'silver_results', count(*) FROM {{silver_results}}
UNION ALL SELECT 'gold', 'fct_results', count(*) FROM {{fct_results}}
UNION ALL SELECT 'gold', 'dim_events', count(*) FROM {{dim_events}}
UNION ALL SELECT 'gold', 'dim_athlete', count(*) FROM {{dim_athlete}}
UNION ALL SELECT 'gold', 'mart_distance_races', count(*) FROM {{mart_distance_races}}
UNION ALL SELECT 'gold', 'mart_timed_races', count(*) FROM {{mart_timed_races}}
UNION ALL SELECT 'gold', 'mart_host_country_races', count(*) FROM {{mart_host_country_races}}
UNION ALL SELECT 'gold', 'mart_events_calendar', count(*) FROM {{mart_events_calendar}}
UNION ALL SELECT 'gold', 'mart_gender_popularity', count(*) FROM {{mart_gender_popularity}}
UNION ALL SELECT 'gold', 'mart_top_countries', count(*) FROM {{mart_top_countries}}
