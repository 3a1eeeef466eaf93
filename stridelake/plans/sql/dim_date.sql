SELECT d::DATE AS date, year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day_of_month,
    quarter(d)::INTEGER AS quarter, isodow(d)::INTEGER AS weekday_number, dayname(d) AS weekday_name,
    monthname(d) AS month_name, strftime(d, '%Y%m%d')::INTEGER AS date_id
FROM generate_series(TIMESTAMP '1900-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS days(d)
