SELECT source_file, file_row, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
       store_and_fwd_flag, total_amount
FROM database_trips
WHERE total_amount > 0
