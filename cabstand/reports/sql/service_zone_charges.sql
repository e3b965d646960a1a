SELECT service_zone, payment_type, charge,
       count(*) FILTER (TRY_CAST(amount AS DECIMAL(38, 6)) > 0) AS charged_trips,
       count(*) FILTER (TRY_CAST(amount AS DECIMAL(38, 6)) < 0) AS refunded_trips,
       round(sum(TRY_CAST(amount AS DECIMAL(38, 6))), 2)::DOUBLE AS net_amount
FROM joined_trips UNPIVOT INCLUDE NULLS (amount FOR charge IN (
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee
))
GROUP BY ALL
