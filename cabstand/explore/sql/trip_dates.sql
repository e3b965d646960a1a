SELECT source_file, file_row, tpep_pickup_datetime::DATE AS pickup_date,
       tpep_dropoff_datetime::DATE AS dropoff_date
FROM trips
