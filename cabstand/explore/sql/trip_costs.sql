SELECT source_file, file_row, tpep_pickup_datetime::DATE AS trip_date,
       epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS time_taken, tip_amount,
       round(TRY_CAST(total_amount - tip_amount AS DECIMAL(38, 6)), 2)::DOUBLE AS trip_cost
FROM trips
