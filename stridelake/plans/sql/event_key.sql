SELECT clean_name AS event_name, year_of_event AS raw_year, event_id, count(*) AS row_count
FROM {{parsed_rows}}
GROUP BY 1, 2, 3
