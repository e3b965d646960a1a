SELECT file_name, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips_count
FROM csv_trips
GROUP BY ALL
