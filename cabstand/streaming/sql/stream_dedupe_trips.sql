SELECT * EXCLUDE (source_file, file_row) FROM trips
UNION
SELECT * EXCLUDE (source_file, issued_at) FROM trip_reissues
