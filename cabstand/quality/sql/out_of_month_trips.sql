SELECT source_file, pickup_month,
       date_diff('month', pickup_month, file_month)::INTEGER AS months_late,
       count(*) AS trips_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS file_share
FROM (
    SELECT source_file, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           TRY_CAST(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') || '-01' AS DATE) AS file_month
    FROM trips
)
GROUP BY 1, 2, 3
