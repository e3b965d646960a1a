SELECT (3 - bit_count(grouping(puborough, puzone, pickup_month)))::INTEGER AS depth,
       puborough, puzone, pickup_month, count(*) AS trips_count,
       round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue
FROM (SELECT *, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month FROM joined_trips)
GROUP BY ROLLUP (puborough, puzone, pickup_month)
HAVING count(*) > 0
