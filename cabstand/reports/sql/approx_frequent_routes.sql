SELECT pulocationid, dolocationid, hour(tpep_pickup_datetime)::INTEGER AS hour_of_day,
       count(*) AS estimated_trips, sum(count(*)) OVER ()::BIGINT AS all_trips
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY estimated_trips >= 0.0005 * all_trips
