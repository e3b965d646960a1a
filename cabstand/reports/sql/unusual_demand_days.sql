WITH days AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS date, count(*) AS n
    FROM trips
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT e.pulocationid, d.date, avg(e.n) AS expected
    FROM (SELECT DISTINCT date FROM days) d
    JOIN days e ON e.date BETWEEN d.date - 28 AND d.date - 7 AND isodow(e.date) = isodow(d.date)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT pulocationid, date, coalesce(n, 0) AS pickups, expected,
       if(pickups > expected, 'surge', 'slump') AS direction
FROM judged LEFT JOIN days USING (pulocationid, date)
WHERE pickups >= 2 * expected OR pickups <= expected / 2
