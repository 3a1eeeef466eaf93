WITH children AS (
    SELECT 'fct_results.event_id' AS foreign_key, event_id AS key FROM {{fct_results}}
    UNION ALL SELECT 'fct_results.athlete_id', athlete_id FROM {{fct_results}}
    UNION ALL SELECT 'dim_athlete.athlete_country_code', athlete_country_code FROM {{dim_athlete}}
    UNION ALL SELECT 'dim_events.event_start_date', event_start_date::VARCHAR FROM {{dim_events}}
), parents AS (
    SELECT 'fct_results.event_id' AS foreign_key, event_id AS key FROM {{dim_events}}
    UNION ALL SELECT 'fct_results.athlete_id', athlete_id FROM {{dim_athlete}}
    UNION ALL SELECT 'dim_athlete.athlete_country_code', country_code FROM country_codes
    UNION ALL SELECT 'dim_events.event_start_date', date::VARCHAR FROM {{dim_date}}
), resolved AS (
    SELECT *, (SELECT count(*) FROM parents WHERE foreign_key = child.foreign_key AND key = child.key) AS matches
    FROM children AS child
), unused AS (
    FROM parents WHERE key IS NOT NULL EXCEPT FROM children
)
SELECT foreign_key, count(matches) AS child_rows, count(matches) - count(key) AS null_keys,
    count(key) FILTER (matches = 0) AS orphan_rows, count(key) FILTER (matches > 1) AS multiplied_rows,
    (SELECT count(*) FROM unused WHERE unused.foreign_key = checked.foreign_key) AS unused_keys
FROM unnest([
    'fct_results.event_id', 'fct_results.athlete_id', 'dim_athlete.athlete_country_code', 'dim_events.event_start_date'
]) AS checked(foreign_key)
LEFT JOIN resolved USING (foreign_key)
GROUP BY 1
