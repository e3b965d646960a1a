WITH days AS (
    SELECT dolocationid, tpep_dropoff_datetime::DATE AS date, count(*) AS n FROM trips GROUP BY ALL
)
SELECT d.dolocationid, d.date, d.n AS num_of_drops,
       sum(e.n) FILTER (e.date > d.date - 7) / 7 AS week_average,
       d.n - coalesce(max(e.n) FILTER (e.date = d.date - 7), 0) AS week_change
FROM days d
JOIN days e ON e.dolocationid = d.dolocationid AND e.date BETWEEN d.date - 7 AND d.date
GROUP BY 1, 2, 3
