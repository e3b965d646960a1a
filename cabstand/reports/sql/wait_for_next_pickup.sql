SELECT d.source_file, d.file_row, d.dolocationid, p.tpep_pickup_datetime AS next_pickup,
       (epoch_us(p.tpep_pickup_datetime) - epoch_us(d.tpep_dropoff_datetime)) / 1e6 AS wait_seconds
FROM trips d
ASOF LEFT JOIN trips p
    ON p.pulocationid = d.dolocationid AND d.tpep_dropoff_datetime < p.tpep_pickup_datetime
WHERE d.tpep_dropoff_datetime IS NOT NULL AND d.dolocationid IS NOT NULL
