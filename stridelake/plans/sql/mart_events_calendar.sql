SELECT DISTINCT event_name, host_country_code, event_start_date, event_end_date, year, quarter, month, month_name,
    weekday_name
FROM {{dim_events}} LEFT JOIN {{dim_date}} ON date = event_start_date
WHERE event_id IN (SELECT event_id FROM {{fct_results}})
