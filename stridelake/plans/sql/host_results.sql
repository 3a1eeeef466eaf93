-- The host mart with each result once.
SELECT DISTINCT * EXCLUDE (country_name) FROM {{mart_host_country_races}}
