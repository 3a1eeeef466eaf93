SELECT column_name, column_no, count(present) AS row_count, count(present) - count(cell) AS null_count,
    count(DISTINCT cell) + (count(present) > count(cell))::INTEGER AS distinct_count
FROM {{source_cells}}
GROUP BY 1, 2
