WITH key_columns AS (
    SELECT 'dim_events.event_id' AS subject, event_id AS cell FROM {{dim_events}}
    UNION ALL SELECT 'dim_events.event_name', event_name FROM {{dim_events}}
    UNION ALL SELECT 'dim_events.event_unit_type', event_unit_type FROM {{dim_events}}
    UNION ALL SELECT 'dim_events.host_country_code', host_country_code FROM {{dim_events}}
    UNION ALL SELECT 'fct_results.event_id', event_id FROM {{fct_results}}
    UNION ALL SELECT 'fct_results.result_id', result_id FROM {{fct_results}}
    UNION ALL SELECT 'fct_results.athlete_id', athlete_id FROM {{fct_results}}
    UNION ALL SELECT 'dim_athlete.athlete_id', athlete_id FROM {{dim_athlete}}
), measured AS (
    SELECT subject, count(*) - count(DISTINCT [cell]) AS surplus, count(*) - count(cell) AS missing
    FROM key_columns
    GROUP BY 1
)
SELECT 'row_count' AS check_name, 'race_results' AS subject, count(*) AS observed FROM {{arrivals}}
UNION ALL SELECT 'row_count', 'silver_results', count(*) FROM {{silver_results}}
UNION ALL SELECT 'row_count', 'fct_results', count(*) FROM {{fct_results}}
UNION ALL SELECT 'row_count', 'dim_events', count(*) FROM {{dim_events}}
UNION ALL SELECT 'row_count', 'dim_athlete', count(*) FROM {{dim_athlete}}
UNION ALL SELECT 'host_rows', 'silver_results', count(*) FROM {{silver_results}} WHERE host_country_code = 'SWE'
UNION ALL SELECT 'host_rows', 'dim_events', count(*) FROM {{dim_events}} WHERE host_country_code = 'SWE'
UNION ALL
SELECT 'duplicate_keys', subject, coalesce(surplus, 0)
FROM unnest(['dim_events.event_id', 'fct_results.result_id', 'dim_athlete.athlete_id']) AS checked(subject)
LEFT JOIN measured USING (subject)
UNION ALL
SELECT 'null_values', subject, coalesce(missing, 0)
FROM unnest([
    'dim_events.event_id', 'dim_events.event_name', 'dim_events.event_unit_type', 'dim_events.host_country_code',
    'fct_results.event_id', 'fct_results.result_id', 'fct_results.athlete_id'
]) AS checked(subject)
LEFT JOIN measured USING (subject)
