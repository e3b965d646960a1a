WITH rides AS (
    SELECT *, (SELECT min(borough) FROM taxi_zone WHERE locationid = pulocationid) AS borough,
           (SELECT min(borough) FROM taxi_zone WHERE locationid = dolocationid) AS end_borough,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes
    FROM trips
)
SELECT borough, isodow(tpep_pickup_datetime) > 5 AS is_weekend,
       hour(tpep_pickup_datetime)::INTEGER AS hour_of_day, count(*) AS trips_count,
       round(sum(trip_distance) / sum(minutes) * 60, 6) AS miles_per_hour
FROM rides
WHERE borough = end_borough AND minutes BETWEEN 1 AND 180
  AND trip_distance > 0 AND trip_distance * 60 <= minutes * 80
GROUP BY ALL
