WITH in_silver AS (SELECT year_of_event, count(DISTINCT event_id) AS n FROM {{silver_results}} GROUP BY 1),
in_gold AS (SELECT year_of_event, count(DISTINCT event_id) AS n FROM {{dim_events}} GROUP BY 1)
SELECT year_of_event, coalesce(in_silver.n, 0) AS silver_events, coalesce(in_gold.n, 0) AS gold_events,
    in_silver.n IS NOT DISTINCT FROM in_gold.n AS agrees
FROM in_silver FULL JOIN in_gold USING (year_of_event)
ORDER BY 1 DESC
LIMIT 10
