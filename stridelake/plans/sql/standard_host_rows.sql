-- The rows per year of the host mart, with standardised host codes.
WITH events AS (
    SELECT DISTINCT ON (event_id) event_id, event_unit_type, event_name, event_start_date, event_end_date,
        year_of_event, event_number_of_finishers, event_distance_value, event_distance_km, host_country_code
    FROM {{standard_hosts}}
    ORDER BY ALL DESC NULLS LAST
)
SELECT year_of_event, count(*) AS host_rows FROM {{star_join}}
WHERE event_id IN (SELECT event_id FROM events WHERE host_country_code = 'SWE')
GROUP BY 1
