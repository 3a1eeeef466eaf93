WITH cells AS (
    SELECT column_name, cell, delivery, min(delivery) OVER (PARTITION BY column_name, cell) = 2 AS is_new
    FROM (SELECT * EXCLUDE (source_file, ingestion_timestamp) FROM {{two_deliveries}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivery))))
)
SELECT column_name, avg((cell IS NULL)::INTEGER) FILTER (delivery = 1) AS null_share_before,
    avg((cell IS NULL)::INTEGER) FILTER (delivery = 2) AS null_share_now,
    count(DISTINCT cell) FILTER (is_new) AS new_values,
    avg((is_new AND cell IS NOT NULL)::INTEGER) FILTER (delivery = 2) AS new_value_share
FROM cells
GROUP BY 1
