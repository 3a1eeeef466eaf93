SELECT athlete_id, athlete_country, athlete_country_code FROM {{parsed_rows}} WHERE athlete_country_code IS NOT NULL
