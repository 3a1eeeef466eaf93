-- The raw rows that become silver rows.
SELECT * FROM {{numbered_copies}} WHERE copy_no = 1 AND event_year >= 1900 AND athlete_country_code IS NOT NULL
