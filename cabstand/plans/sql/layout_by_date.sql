SELECT date_role, date, count(*) AS trips_count,
       round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue
FROM (
    SELECT 'pickup' AS date_role, tpep_pickup_datetime::DATE AS date, total_amount FROM trips
    UNION ALL
    SELECT 'dropoff', tpep_dropoff_datetime::DATE, total_amount FROM trips
)
GROUP BY ALL
