WITH ends (location_role, locationid, borough, total_amount) AS (
    SELECT 'pickup', pulocationid, puborough, total_amount FROM joined_trips
    UNION ALL
    SELECT 'dropoff', dolocationid, doborough, total_amount FROM joined_trips
)
SELECT location_role, locationid, borough, count(*) AS trips_count,
       round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue
FROM ends
GROUP BY ALL
