SELECT tpep_pickup_datetime::DATE AS date, count(*) AS trips_count,
       (SELECT count(*) FROM trips) AS all_trips
FROM trips
GROUP BY 1
