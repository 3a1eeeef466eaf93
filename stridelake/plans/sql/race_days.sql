SELECT event_start_date AS date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
    day(date)::INTEGER AS day_of_month, quarter(date)::INTEGER AS quarter, isodow(date)::INTEGER AS weekday_number,
    dayname(date) AS weekday_name, monthname(date) AS month_name, strftime(date, '%Y%m%d')::INTEGER AS date_id,
    events, results
FROM (
    SELECT event_start_date, count(DISTINCT event_id) AS events, count(*) AS results
    FROM {{silver_results}} WHERE event_start_date IS NOT NULL GROUP BY ALL
)
