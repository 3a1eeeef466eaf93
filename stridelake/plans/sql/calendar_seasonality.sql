SELECT host_country_code, month, weekday_name, count(*) AS events,
    count(*) / sum(count(*)) OVER (PARTITION BY host_country_code) AS host_share
FROM {{mart_events_calendar}}
WHERE month IS NOT NULL
GROUP BY 1, 2, 3
