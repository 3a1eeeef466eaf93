SELECT athlete_id, event_name AS raw_event_name, clean_name AS event_name, host_country_code FROM {{parsed_rows}}
