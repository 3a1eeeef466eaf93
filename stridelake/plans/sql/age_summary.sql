SELECT count(age) AS age_count, avg(age) AS mean_age, stddev_samp(age) AS stddev_age, min(age) AS min_age,
    max(age) AS max_age
FROM (SELECT event_year - birth_year AS age FROM {{parsed_rows}})
