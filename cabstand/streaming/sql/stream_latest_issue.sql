SELECT source_file, tpep_pickup_datetime::DATE AS pickup_date, issued_at, count(*) AS trips_count,
       round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue
FROM newest_reissues
GROUP BY ALL
