SELECT * EXCLUDE (file_row) FROM trips
UNION ALL BY NAME
SELECT * FROM conformed_legacy_trips
