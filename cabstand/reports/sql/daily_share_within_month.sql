WITH days AS (
    SELECT tpep_pickup_datetime::DATE AS date, count(*) AS n
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY 1
)
SELECT d.date, d.n AS trips_count,
       ((d.n * 100000 // sum(d.n) OVER same_month + 5) // 10) / 100 AS perc_of_month,
       percent_rank() OVER (same_month ORDER BY d.n) AS percentile_in_month,
       if(day(d.date - INTERVAL 1 MONTH) = day(d.date), coalesce(p.n, 0), NULL)
           AS previous_month_trips
FROM days d
LEFT JOIN days p ON p.date = d.date - INTERVAL 1 MONTH
WINDOW same_month AS (PARTITION BY date_trunc('month', d.date))
