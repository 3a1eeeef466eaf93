SELECT host_country_code, event_year AS year_of_event,
    (SELECT min(country_name) FROM country_codes WHERE country_code = host_country_code) AS host_name,
    count(DISTINCT [event_id, athlete_id, clean_performance]) AS results
FROM {{parsed_rows}}
WHERE is_valid AND event_year >= 1900
GROUP BY 1, 2
