SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       tpep_pickup_datetime::DATE AS date, count(*) AS trips_count
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY pickup_month ORDER BY trips_count DESC, date) = 1
