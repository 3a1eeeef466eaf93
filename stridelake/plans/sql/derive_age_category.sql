WITH aged AS (SELECT *, year_of_event - athlete_year_of_birth AS age FROM {{silver_results}})
SELECT event_id, athlete_id, athlete_performance, age,
    CASE WHEN age IS NOT NULL THEN
        athlete_gender || coalesce(list_filter([23, 35, 40, 45, 50, 55, 60, 65, 70], lambda bound: bound > age)[1], 70)
    END AS derived_category
FROM aged
