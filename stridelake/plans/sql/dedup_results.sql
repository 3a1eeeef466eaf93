SELECT event_id, athlete_id, clean_performance AS athlete_performance, event_distance_length, athlete_country,
    athlete_year_of_birth, source_file, copies
FROM {{numbered_copies}}
WHERE copy_no = 1
