SELECT r.source_file AS refund_file, r.file_row AS refund_row,
       c.source_file AS charge_file, c.file_row AS charge_row, c.total_amount AS amount
FROM trips r
JOIN trips c
    USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
WHERE c.total_amount > 0 AND isfinite(c.total_amount) AND r.total_amount = -c.total_amount
