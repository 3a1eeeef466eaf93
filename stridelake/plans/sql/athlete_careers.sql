WITH seasons AS (
    SELECT DISTINCT athlete_id, year_of_event,
        year_of_event - dense_rank() OVER (PARTITION BY athlete_id ORDER BY year_of_event) AS streak
    FROM {{silver_results}}
), streaks AS (
    SELECT athlete_id, max(length)::INTEGER AS longest_streak
    FROM (SELECT athlete_id, count(*) AS length FROM seasons GROUP BY athlete_id, streak)
    GROUP BY 1
)
SELECT athlete_id, count(*) AS results, count(DISTINCT event_id) AS events, min(year_of_event) AS first_year,
    max(year_of_event) AS last_year, longest_streak, coalesce(sum(event_distance_km), 0)::DECIMAL(20, 1) AS total_km,
    count(DISTINCT nullif(host_country_code, '')) AS host_countries
FROM {{silver_results}} JOIN streaks USING (athlete_id)
GROUP BY athlete_id, longest_streak
