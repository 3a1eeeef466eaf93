SELECT *, if(event_id IN (SELECT event_id FROM {{dim_events}}), 'updated', 'inserted') AS change_type
FROM (FROM {{dim_events over two_deliveries}} EXCEPT FROM {{dim_events}})
UNION ALL
SELECT *, 'unchanged' FROM (FROM {{dim_events over two_deliveries}} INTERSECT FROM {{dim_events}})
