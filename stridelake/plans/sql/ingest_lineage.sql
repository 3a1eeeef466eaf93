WITH loaded AS (
    SELECT source_file, make_timestamp(min(epoch_us(ingestion_timestamp)))::DATE AS load_date, count(*) AS raw_rows,
        count(*) FILTER (is_valid) AS valid_rows
    FROM {{parsed_rows}}
    GROUP BY 1
), firsts AS (
    SELECT source_file, count(*) AS n FROM {{dedup_results}} GROUP BY 1
), kept AS (
    SELECT source_file, count(*) AS n FROM {{kept_copies}} GROUP BY 1
)
SELECT loaded.*, coalesce(firsts.n, 0) AS first_copies, coalesce(kept.n, 0) AS silver_rows
FROM loaded LEFT JOIN firsts USING (source_file) LEFT JOIN kept USING (source_file)
