WITH numbers AS (
    SELECT *, if(regexp_full_match(trim(cell, ' '), '[+-]?\d{1,18}(\.\d*)?'), TRY_CAST(cell AS DOUBLE), NULL) AS number
    FROM {{source_cells}}
)
SELECT column_name, count(cell) AS value_count, min(cell) AS min_text, max(cell) AS max_text,
    count(number) AS number_count, avg(number) AS mean_number, stddev_samp(number) AS stddev_number,
    min(number) AS min_number, max(number) AS max_number
FROM numbers
GROUP BY 1
