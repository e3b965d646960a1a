SELECT source_file, file_row, tpep_pickup_datetime::DATE AS date, tip_amount
FROM trips
ORDER BY date NULLS LAST, tip_amount DESC NULLS FIRST
