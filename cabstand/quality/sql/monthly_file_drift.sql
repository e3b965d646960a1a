WITH readings AS (
    SELECT source_file, measure,
           CASE WHEN measure IN ('vendorid', 'ratecodeid', 'payment_type') THEN x
                WHEN isfinite(x) THEN sign(x) * floor(log2(floor(abs(x)) + 2.5)) END AS band
    FROM (
        SELECT *,
               (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes
        FROM trips
    ) UNPIVOT INCLUDE NULLS (x FOR measure IN (
        minutes, trip_distance, tip_amount, total_amount, vendorid, ratecodeid, payment_type
    ))
), shares AS (
    SELECT source_file AS file, measure, band,
           count(*) / sum(count(*)) OVER (PARTITION BY source_file, measure) AS share
    FROM readings
    GROUP BY 1, 2, 3
), pairs AS (
    SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS previous_file
    FROM (SELECT DISTINCT source_file FROM trips)
    QUALIFY previous_file IS NOT NULL
), compared AS (
    SELECT source_file, previous_file, measure, band,
           greatest(max(share) FILTER (file = source_file), 1e-4) AS p,
           greatest(max(share) FILTER (file = previous_file), 1e-4) AS q
    FROM pairs JOIN shares ON file IN (source_file, previous_file)
    GROUP BY ALL
)
SELECT source_file, previous_file, measure, round(sum((p - q) * ln(p / q)), 6) AS stability_index
FROM compared
GROUP BY ALL
