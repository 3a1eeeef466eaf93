SELECT event_id, min(event_name) AS event_name, count(*) AS results, count(DISTINCT event_unit_type) AS unit_types,
    count(DISTINCT [event_unit_type, event_distance_value::VARCHAR]) AS courses,
    count(DISTINCT [host_country_code]) AS hosts, count(DISTINCT [event_start_date]) AS start_dates
FROM {{silver_results}}
GROUP BY 1
HAVING greatest(unit_types, courses, hosts, start_dates) > 1
