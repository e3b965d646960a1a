SELECT tpep_dropoff_datetime::DATE AS date, dolocationid, count(*) AS num_of_drops
FROM trips
GROUP BY ALL
