WITH versions AS (
    SELECT *, true AS was, source_file NOT IN (SELECT source_file FROM trip_reissues) AS stays
    FROM trips
    UNION ALL BY NAME
    SELECT *, false AS was, true AS stays FROM newest_reissues
), totals AS (
    SELECT tpep_pickup_datetime::DATE AS date, p.borough AS puborough,
           count(*) FILTER (was) AS old_count, count(*) FILTER (stays) AS trips_count,
           round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))) FILTER (was), 2) AS old_revenue,
           round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))) FILTER (stays), 2) AS revenue
    FROM versions
    LEFT JOIN taxi_zone p ON p.locationid = pulocationid
    LEFT JOIN taxi_zone d ON d.locationid = dolocationid
    GROUP BY 1, 2
)
SELECT date, puborough, trips_count, revenue::DOUBLE AS total_revenue,
       CASE WHEN old_count = 0 THEN 'inserted'
            WHEN old_count <> trips_count OR old_revenue IS DISTINCT FROM revenue THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM totals
WHERE trips_count > 0
