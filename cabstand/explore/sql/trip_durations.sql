SELECT source_file, file_row,
       epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS time_taken
FROM trips
