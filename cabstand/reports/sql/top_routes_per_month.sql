WITH routes AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           pulocationid, dolocationid, count(*) AS trips_count,
           round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_month,
       row_number() OVER (
           PARTITION BY pickup_month ORDER BY trips_count DESC, pulocationid, dolocationid
       )::INTEGER AS route_rank,
       pulocationid, dolocationid,
       (SELECT min(zone_name) FROM taxi_zone WHERE locationid = pulocationid) AS puzone,
       (SELECT min(zone_name) FROM taxi_zone WHERE locationid = dolocationid) AS dozone,
       trips_count, total_revenue
FROM routes
QUALIFY route_rank <= 10
