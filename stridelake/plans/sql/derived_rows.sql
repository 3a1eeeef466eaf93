-- Every row of silver and of the gold tables that follow from it, as text.
SELECT 'silver_results' AS table_name, to_json(t)::VARCHAR AS content FROM {{silver_results}} AS t
UNION ALL SELECT 'fct_results', to_json(t)::VARCHAR FROM {{fct_results}} AS t
UNION ALL SELECT 'dim_events', to_json(t)::VARCHAR FROM {{dim_events}} AS t
UNION ALL SELECT 'dim_athlete', to_json(t)::VARCHAR FROM {{dim_athlete}} AS t
UNION ALL SELECT 'mart_distance_races', to_json(t)::VARCHAR FROM {{mart_distance_races}} AS t
UNION ALL SELECT 'mart_timed_races', to_json(t)::VARCHAR FROM {{mart_timed_races}} AS t
UNION ALL SELECT 'mart_host_country_races', to_json(t)::VARCHAR FROM {{mart_host_country_races}} AS t
UNION ALL SELECT 'mart_events_calendar', to_json(t)::VARCHAR FROM {{mart_events_calendar}} AS t
UNION ALL SELECT 'mart_gender_popularity', to_json(t)::VARCHAR FROM {{mart_gender_popularity}} AS t
UNION ALL SELECT 'mart_top_countries', to_json(t)::VARCHAR FROM {{mart_top_countries}} AS t
