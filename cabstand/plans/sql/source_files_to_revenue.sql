SELECT tpep_pickup_datetime::DATE AS date, p.borough AS puborough,
       round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue
FROM trips
LEFT JOIN csv_zones p ON p.locationid = pulocationid
LEFT JOIN csv_zones d ON d.locationid = dolocationid
GROUP BY ALL
