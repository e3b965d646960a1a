WITH delivered AS (
    SELECT *, issued_at IS NOT DISTINCT FROM max(issued_at) OVER (PARTITION BY source_file)
        AS is_current
    FROM (SELECT * EXCLUDE (file_row) FROM trips UNION ALL BY NAME SELECT * FROM trip_reissues)
), compared AS (
    SELECT *, is_current AND 1 = row_number() OVER (
        PARTITION BY is_current, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
            passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid,
            dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, total_amount, congestion_surcharge, airport_fee
        ORDER BY source_file
    ) AS is_first
    FROM delivered
), paired AS (
    SELECT *, if(
        total_amount > 0,
        count_if(total_amount > 0) OVER turn <= count_if(total_amount < 0) OVER ride,
        count_if(total_amount < 0) OVER turn <= count_if(total_amount > 0) OVER ride
    ) AS has_partner
    FROM compared
    WINDOW ride AS (
        PARTITION BY is_first, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, abs(total_amount)
    ), turn AS (ride ORDER BY source_file ROWS UNBOUNDED PRECEDING)
)
SELECT source_file,
       CASE WHEN NOT is_current THEN 'superseded'
            WHEN NOT is_first THEN 'duplicate'
            WHEN has_partner AND isfinite(total_amount) AND total_amount <> 0
                AND vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
                AND tpep_dropoff_datetime - tpep_pickup_datetime IS NOT NULL THEN 'cancelled'
            WHEN tpep_dropoff_datetime >= tpep_pickup_datetime
                AND pulocationid IN (SELECT locationid FROM taxi_zone)
                AND dolocationid IN (SELECT locationid FROM taxi_zone)
                AND isfinite(total_amount) AND total_amount > 0 THEN 'kept'
            ELSE 'invalid' END AS fate,
       count(*) AS trips_count,
       round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue
FROM paired
GROUP BY 1, 2
