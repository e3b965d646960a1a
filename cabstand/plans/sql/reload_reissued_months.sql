SELECT * FROM newest_reissues
UNION ALL BY NAME
SELECT * EXCLUDE (file_row) FROM trips ANTI JOIN trip_reissues USING (source_file)
