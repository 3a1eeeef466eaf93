SELECT clean_name AS event_name, count(*) FILTER (delivery = 2) AS late_rows, count(*) AS bronze_rows,
    (SELECT count(*) FROM {{silver_results over two_deliveries}} AS kept WHERE kept.event_name = clean_name)
        AS silver_rows,
    (SELECT count(*) FROM {{dim_events over two_deliveries}} AS event WHERE event.event_name = clean_name)
        AS dimension_rows
FROM {{parsed_rows over two_deliveries}}
WHERE clean_name IS NOT NULL
GROUP BY clean_name
HAVING late_rows > 0
