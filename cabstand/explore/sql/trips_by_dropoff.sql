SELECT source_file, file_row, tpep_dropoff_datetime::DATE AS date, dolocationid AS location
FROM trips
ORDER BY date NULLS LAST, location NULLS LAST
