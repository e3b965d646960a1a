SELECT tpep_pickup_datetime::DATE AS date, puborough, count(*) AS trips_count,
       round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue
FROM joined_trips
GROUP BY ALL
