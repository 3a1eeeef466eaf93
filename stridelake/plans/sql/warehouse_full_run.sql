SELECT * FROM {{table_sizes over landed_delivery}}
UNION ALL SELECT 'bronze', 'raw_countries', count(*) FROM country_codes
UNION ALL SELECT 'gold', 'dim_country', count(*) FROM {{dim_country}}
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM {{dim_date}}
