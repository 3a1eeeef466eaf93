SELECT host_country_code, athlete_country_code, count(*) AS results, count(DISTINCT athlete_id) AS athletes,
    count(*) / sum(count(*)) OVER (PARTITION BY host_country_code) AS host_share
FROM {{silver_results}}
GROUP BY 1, 2
