SELECT puborough, doborough, count(*) AS trips_count,
       count(*) / sum(count(*)) OVER (PARTITION BY puborough) AS origin_share,
       round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue,
       avg(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))
           FILTER (tpep_dropoff_datetime > tpep_pickup_datetime) / 60e6 AS mean_minutes
FROM joined_trips
GROUP BY 1, 2
