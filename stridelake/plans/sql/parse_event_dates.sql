SELECT athlete_id, event_dates, event_start_date, event_end_date FROM {{parsed_rows}}
