-- The exact figures that approx_athletes_per_host estimates.
SELECT ['host_year', 'host', NULL, 'all'][1 + grouping(host_country_code, year_of_event)] AS grain, host_country_code,
    year_of_event, count(*) AS results, count(DISTINCT athlete_id) AS athletes
FROM {{silver_results}}
WHERE athlete_id IS NOT NULL
GROUP BY ROLLUP (host_country_code, year_of_event)
HAVING count(*) > 0
