WITH turns AS (
    SELECT *, abs(total_amount) AS amount, row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, total_amount
        ORDER BY source_file, file_row
    ) AS turn
    FROM trips
    WHERE isfinite(total_amount)
)
SELECT r.source_file, r.file_row, r.total_amount,
       c.source_file AS charge_file, c.file_row AS charge_row
FROM (FROM turns WHERE total_amount < 0) r
LEFT JOIN (FROM turns WHERE total_amount > 0) c USING (
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, amount, turn
)
