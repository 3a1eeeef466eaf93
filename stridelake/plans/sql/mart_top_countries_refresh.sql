WITH totals AS (
    SELECT *, false AS is_later FROM {{mart_top_countries}}
    UNION ALL
    SELECT *, true FROM {{mart_top_countries over two_deliveries}}
)
SELECT athlete_country_code, event_unit_type, event_name, country_name,
    max(if(is_later, 0, total_finishers)) AS finishers_before, max(if(is_later, total_finishers, 0)) AS finishers_after
FROM totals
GROUP BY ALL
HAVING finishers_before <> finishers_after
