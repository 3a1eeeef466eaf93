WITH banded AS (
    SELECT event_unit_type AS unit, athlete_gender, year_of_event - athlete_year_of_birth AS age,
        if(age BETWEEN 0 AND 99, (age // 10 * 10) || '-' || (age // 10 * 10 + 9), 'unknown') AS band
    FROM {{host_results}}
)
SELECT coalesce(unit, 'all') AS event_unit_type, coalesce(band, 'all') AS age_band,
    count(*) FILTER (athlete_gender = 'M') AS men, count(*) FILTER (athlete_gender = 'W') AS women,
    count(*) FILTER (coalesce(athlete_gender, '') NOT IN ('M', 'W')) AS other_gender, count(*) AS results
FROM banded
GROUP BY CUBE (unit, band)
HAVING count(*) > 0
