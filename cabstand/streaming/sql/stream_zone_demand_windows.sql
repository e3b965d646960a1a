SELECT time_bucket(INTERVAL 30 MINUTE, tpep_dropoff_datetime) - to_minutes(back) AS window_start,
       dolocationid, count(*) AS num_of_drops,
       max(total_amount) FILTER (isfinite(total_amount)) AS highest_fee
FROM (SELECT *, unnest([0, 30]) AS back FROM trips WHERE tpep_dropoff_datetime IS NOT NULL)
GROUP BY 1, 2
