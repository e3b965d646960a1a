SELECT * FROM trips
WHERE total_amount > 0 AND TRY_CAST(tip_amount AS DECIMAL(38, 6))
    > round(TRY_CAST(total_amount - tip_amount AS DECIMAL(38, 6)), 2)
