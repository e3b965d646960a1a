WITH counts AS (
    SELECT pulocationid, (isodow(tpep_pickup_datetime) - 1) * 24 + hour(tpep_pickup_datetime) AS h,
           count(*) AS n
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT pulocationid, sum(n) AS total, unnest(range(168)) AS h FROM counts GROUP BY 1
)
SELECT pulocationid, (h // 24 + 1)::INTEGER AS weekday, (h % 24)::INTEGER AS hour_of_day,
       coalesce(n, 0) AS pickups, coalesce(n, 0) / total AS location_share
FROM grid LEFT JOIN counts USING (pulocationid, h)
