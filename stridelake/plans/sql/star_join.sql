SELECT fact.result_id, fact.athlete_performance, fact.athlete_average_speed, event.*, athlete.*, country.country_name
FROM {{fct_results}} AS fact
LEFT JOIN {{dim_events}} AS event ON event.event_id = fact.event_id
LEFT JOIN {{dim_athlete}} AS athlete ON athlete.athlete_id = fact.athlete_id
LEFT JOIN country_codes AS country ON country.country_code = athlete.athlete_country_code
