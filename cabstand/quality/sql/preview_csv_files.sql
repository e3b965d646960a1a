SELECT file_name, record_no, len(fields)::INTEGER AS field_count,
       f[1] AS vendorid, f[2] AS tpep_pickup_datetime, f[3] AS tpep_dropoff_datetime,
       f[4] AS passenger_count, f[5] AS trip_distance, f[6] AS ratecodeid,
       f[7] AS store_and_fwd_flag, f[8] AS pulocationid, f[9] AS dolocationid,
       f[10] AS payment_type, f[11] AS fare_amount, f[12] AS extra, f[13] AS mta_tax,
       f[14] AS tip_amount, f[15] AS tolls_amount, f[16] AS improvement_surcharge,
       f[17] AS total_amount, f[18] AS congestion_surcharge, f[19] AS airport_fee
FROM (SELECT *, [if(x IN ('', 'NA', 'N/A'), NULL, x) FOR x IN fields] AS f FROM csv_records)
WHERE record_no BETWEEN 0 AND 99
