SELECT file_name, line_no, record_no, nullif(fields[7], '') AS flag_as_written,
       f[1]::DOUBLE::INTEGER AS vendorid, f[2]::TIMESTAMP AS tpep_pickup_datetime,
       f[3]::TIMESTAMP AS tpep_dropoff_datetime, f[4]::DOUBLE::BIGINT AS passenger_count,
       f[5]::DOUBLE AS trip_distance, f[6]::DOUBLE::BIGINT AS ratecodeid,
       f[7] AS store_and_fwd_flag, f[8]::DOUBLE::INTEGER AS pulocationid,
       f[9]::DOUBLE::INTEGER AS dolocationid, f[10]::DOUBLE::BIGINT AS payment_type,
       f[11]::DOUBLE AS fare_amount, f[12]::DOUBLE AS extra, f[13]::DOUBLE AS mta_tax,
       f[14]::DOUBLE AS tip_amount, f[15]::DOUBLE AS tolls_amount,
       f[16]::DOUBLE AS improvement_surcharge, f[17]::DOUBLE AS total_amount,
       f[18]::DOUBLE AS congestion_surcharge, f[19]::DOUBLE AS airport_fee
FROM (
    SELECT *, [if(verdict <> 'ok' OR x IN ('', 'NA', 'N/A'), NULL, x) FOR x IN fields] AS f
    FROM csv_records JOIN csv_verdicts USING (file_name)
    WHERE verdict = 'ok' AND record_no >= 0
)
