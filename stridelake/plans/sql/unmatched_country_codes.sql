WITH used AS (
    SELECT 'athlete' AS code_role, athlete_country_code AS code FROM {{silver_results}}
    UNION ALL
    SELECT 'host', host_country_code FROM {{silver_results}} WHERE host_country_code IS NOT NULL
), counted AS (
    SELECT code_role, code AS country_code, count(*) AS results,
        (SELECT count(*) FROM country_codes AS listed WHERE listed.country_code = code) AS lookup_rows
    FROM used
    GROUP BY code_role, code
)
SELECT * FROM counted WHERE lookup_rows <> 1
