-- Silver with standardised host codes, and the codes as they were written.
SELECT * REPLACE (
        CASE trim(host_country_code, ' ')
            WHEN 'DAN' THEN 'DEN' WHEN 'IRE' THEN 'IRL' WHEN 'GRB' THEN 'GBR'
            WHEN 'SVE' THEN 'SWE' WHEN 'MAD' THEN 'MDG' ELSE trim(host_country_code, ' ')
        END AS host_country_code
    ), host_country_code AS written_host
FROM {{silver_results}}
