WITH stages AS (
    SELECT 'valid' AS stage, sha256(concat_ws('_', event_id, athlete_id, clean_performance)) AS result_id
    FROM {{parsed_rows}}
    WHERE is_valid
    UNION ALL SELECT 'silver', sha256(concat_ws('_', event_id, athlete_id, athlete_performance)) FROM {{silver_results}}
    UNION ALL SELECT 'fact', result_id FROM {{fct_results}}
)
SELECT stage, result_id, count(*) AS amount
FROM stages
GROUP BY 1, 2
HAVING count(*) > 1
QUALIFY row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, result_id) <= 10
