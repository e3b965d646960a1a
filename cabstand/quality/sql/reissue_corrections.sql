WITH earlier AS (
    SELECT * EXCLUDE (file_row) FROM trips SEMI JOIN trip_reissues USING (source_file)
), later AS (
    SELECT * EXCLUDE (issued_at) FROM newest_reissues
), corrected AS (
    SELECT * EXCLUDE (sign)
    FROM (
        SELECT *, -1 AS sign FROM (FROM earlier EXCEPT ALL FROM later)
        UNION ALL
        SELECT *, 1 FROM (FROM later EXCEPT ALL FROM earlier)
    )
    WINDOW ride AS (PARTITION BY source_file, tpep_pickup_datetime, vendorid, pulocationid)
    QUALIFY count(*) OVER ride = 2 AND sum(sign) OVER ride = 0
), differences AS (
    SELECT source_file, count(DISTINCT [COLUMNS(* EXCLUDE (source_file))]) = 2
    FROM corrected
    GROUP BY source_file, corrected.tpep_pickup_datetime, corrected.vendorid, corrected.pulocationid
)
SELECT source_file, column_name, count(*) AS corrected_trips
FROM (UNPIVOT differences ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE differs)
WHERE differs
GROUP BY ALL
