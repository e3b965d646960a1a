SELECT * EXCLUDE (file_row) FROM trips
UNION ALL
SELECT * EXCLUDE (issued_at) FROM trip_reissues
