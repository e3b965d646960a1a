WITH fares AS (
    SELECT * FROM trips WHERE isfinite(fare_amount) AND fare_amount > 0
), routes AS (
    SELECT pulocationid, dolocationid,
           list_sort(list(fare_amount))[(count(*) + 3) // 4] AS lower_quartile,
           list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM fares
    GROUP BY 1, 2
    HAVING count(*) >= 8
)
SELECT source_file, file_row, pulocationid, dolocationid, fare_amount,
       lower_quartile, upper_quartile
FROM fares JOIN routes USING (pulocationid, dolocationid)
WHERE TRY_CAST(fare_amount AS DECIMAL(28, 6))
    > 4 * upper_quartile::DECIMAL(28, 6) - 3 * lower_quartile::DECIMAL(28, 6)
