SELECT event_year - birth_year AS athlete_age, count(*) AS row_count
FROM {{parsed_rows}}
GROUP BY 1
ORDER BY 1 NULLS FIRST
