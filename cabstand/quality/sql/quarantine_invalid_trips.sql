SELECT * FROM (
    SELECT source_file, file_row, concat_ws(',',
        if(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL, 'missing_time', NULL),
        if(tpep_dropoff_datetime < tpep_pickup_datetime, 'negative_duration', NULL),
        if(pulocationid IN (SELECT locationid FROM taxi_zone), NULL, 'unknown_pickup'),
        if(dolocationid IN (SELECT locationid FROM taxi_zone), NULL, 'unknown_dropoff'),
        if(isfinite(total_amount) AND total_amount > 0, NULL, 'bad_total')
    ) AS reasons
    FROM trips
)
WHERE reasons <> ''
