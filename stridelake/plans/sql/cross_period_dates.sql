WITH texts AS (
    SELECT event_dates, event_start_date, event_end_date, count(*) AS row_count,
        regexp_extract(
            trim(event_dates, ' '),
            '^(?:(\d\d?)\.(?:(\d\d?)\.(\d{4})?)?-)?(\d\d?)\.(\d\d?)\.(\d{4})$',
            ['d1', 'm1', 'y1', 'd2', 'm2', 'y2']
        ) AS p
    FROM {{parse_event_dates}}
    GROUP BY 1, 2, 3
), sides AS (
    SELECT *,
        TRY_CAST(
            if(p.y1 = '', p.y2, p.y1) || '-' || if(p.m1 = '', p.m2, p.m1) || '-' || if(p.d1 = '', p.d2, p.d1) AS DATE
        ) AS first_date,
        TRY_CAST(p.y2 || '-' || p.m2 || '-' || p.d2 AS DATE) AS last_date
    FROM texts
), ranges AS (
    SELECT *, if(first_date BETWEEN DATE '0001-01-01' AND last_date, first_date, NULL) AS start_date,
        if(first_date BETWEEN DATE '0001-01-01' AND last_date, last_date, NULL) AS end_date
    FROM sides
)
SELECT event_dates, start_date, end_date,
    (start_date IS DISTINCT FROM event_start_date) OR (end_date IS DISTINCT FROM event_end_date) AS differs, row_count
FROM ranges
