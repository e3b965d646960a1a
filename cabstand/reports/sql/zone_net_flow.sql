WITH ends (locationid, hour_start, change) AS (
    SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime), -1 FROM trips
    UNION ALL
    SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), 1 FROM trips
)
SELECT locationid, hour_start, count(*) FILTER (change = 1) AS arrivals,
       count(*) FILTER (change = -1) AS departures,
       sum(sum(change)) OVER (
           PARTITION BY locationid, hour_start::DATE ORDER BY hour_start
       )::BIGINT AS day_balance
FROM ends
WHERE locationid IS NOT NULL AND hour_start IS NOT NULL
GROUP BY 1, 2
