SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after
FROM {{table_sizes}} AS earlier JOIN {{table_sizes over two_deliveries}} AS later USING (table_name)
