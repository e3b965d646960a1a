WITH gaps AS (
    SELECT source_file, vendorid, TRY_CAST(total_amount AS DECIMAL(38, 6)) - coalesce(list_sum([
        TRY_CAST(charge AS DECIMAL(38, 6)) FOR charge IN [
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee
        ]
    ]), 0) AS gap
    FROM trips
    WHERE isfinite(total_amount)
)
SELECT source_file, vendorid, count(*) AS trips_checked,
       count(*) FILTER (abs(gap) >= 0.01) AS mismatches,
       coalesce(round(sum(gap) FILTER (abs(gap) >= 0.01), 2), 0)::DOUBLE AS net_gap
FROM gaps
GROUP BY ALL
