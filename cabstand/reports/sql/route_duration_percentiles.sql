WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS n,
           list_sort(list(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))) AS d
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND tpep_dropoff_datetime > tpep_pickup_datetime
    GROUP BY ALL
)
SELECT pulocationid, dolocationid, n AS trips_count, d[(50 * n + 99) // 100] / 1e6 AS p50_seconds,
       d[(90 * n + 99) // 100] / 1e6 AS p90_seconds, d[(99 * n + 99) // 100] / 1e6 AS p99_seconds
FROM routes
