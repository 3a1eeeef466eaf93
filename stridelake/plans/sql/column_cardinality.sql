-- The exact figures that approx_column_cardinality estimates.
SELECT column_name, count(cell) AS value_count, count(DISTINCT cell) AS distinct_values
FROM {{source_cells}}
GROUP BY 1
