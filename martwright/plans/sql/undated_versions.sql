SELECT * EXCLUDE (start_date) FROM first_seen WHERE start_date IS NULL
