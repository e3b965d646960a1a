WITH rides AS (
    SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM trips
    WHERE dropoff > pickup
), steps (instant, change) AS (
    SELECT pickup, 1 FROM rides
    UNION ALL SELECT dropoff, -1 FROM rides
    UNION ALL SELECT pickup::DATE::TIMESTAMP, 0 FROM rides
), levels AS (
    SELECT instant, sum(change) OVER (ORDER BY instant)::BIGINT AS under_way FROM steps
)
SELECT instant::DATE AS date, under_way AS peak_trips, instant AS peak_time
FROM levels
WHERE instant::DATE IN (SELECT pickup::DATE FROM rides)
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY under_way DESC, instant) = 1
