UNPIVOT (
    SELECT count(*) AS consolidated,
           count(DISTINCT (tpep_dropoff_datetime::DATE, dolocationid)) AS daily_dropoff_stats,
           count(DISTINCT [puborough]) AS pickup_boroughs,
           count(DISTINCT (tpep_pickup_datetime::DATE, puborough)) AS daily_borough_revenue,
           count(DISTINCT [tpep_pickup_datetime::DATE]) AS daily_trip_share,
           count(*) FILTER (
               total_amount > 0 AND TRY_CAST(tip_amount AS DECIMAL(38, 6))
                   > round(TRY_CAST(total_amount - tip_amount AS DECIMAL(38, 6)), 2)
           ) AS tips_exceeding_cost
    FROM joined_trips
) ON COLUMNS(*) INTO NAME output_name VALUE row_count
