SELECT later.*,
    CASE
        WHEN NOT EXISTS (FROM {{dim_athlete}} AS earlier WHERE earlier.athlete_id IS NOT DISTINCT FROM later.athlete_id)
            THEN 'inserted'
        ELSE 'updated'
    END AS change_type
FROM (FROM {{dim_athlete over two_deliveries}} EXCEPT FROM {{dim_athlete}}) AS later
UNION ALL
SELECT *, 'unchanged' FROM (FROM {{dim_athlete over two_deliveries}} INTERSECT FROM {{dim_athlete}})
