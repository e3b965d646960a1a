SELECT * REPLACE (
    TRY_CAST(vendorid AS INTEGER) AS vendorid,
    TRY_CAST(pulocationid AS INTEGER) AS pulocationid,
    TRY_CAST(dolocationid AS INTEGER) AS dolocationid,
    if(passenger_count = floor(passenger_count), TRY_CAST(passenger_count AS BIGINT), NULL)
        AS passenger_count,
    if(ratecodeid = floor(ratecodeid), TRY_CAST(ratecodeid AS BIGINT), NULL) AS ratecodeid
)
FROM legacy_trips
