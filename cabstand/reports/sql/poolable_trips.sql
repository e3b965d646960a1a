WITH starts AS (
    SELECT source_file, file_row, pulocationid, dolocationid, epoch_us(tpep_pickup_datetime) AS t
    FROM trips
    WHERE isfinite(total_amount) AND total_amount > 0
), partners AS (
    SELECT pulocationid, dolocationid, a.source_file, a.file_row, count(*) - 1 AS n
    FROM starts a JOIN starts b USING (pulocationid, dolocationid)
    WHERE abs(a.t - b.t) <= 300000000
    GROUP BY ALL
)
SELECT pulocationid, dolocationid, count(*) AS trips_count,
       count(*) FILTER (n > 0) AS poolable_trips, (sum(n) // 2)::BIGINT AS pair_count
FROM partners
GROUP BY ALL
