SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month,
       strftime(tpep_pickup_datetime, 'yellow_tripdata_%Y-%m.parquet') AS file_name,
       strftime(tpep_pickup_datetime, 'yellow_taxi_%Y_%m') AS table_name, count(*) AS trips_count
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
