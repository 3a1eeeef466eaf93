SELECT make_timestamp(epoch_us(ingestion_timestamp))::DATE AS load_date, count(*) AS raw_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows, count(*) FILTER (athlete_country_code IS NULL) AS bad_country_rows,
    count(*) FILTER (event_year < year(make_timestamp(epoch_us(ingestion_timestamp)))) AS backfill_rows
FROM {{parsed_rows}}
GROUP BY 1
