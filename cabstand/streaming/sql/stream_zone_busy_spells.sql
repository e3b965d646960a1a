WITH gaps AS (
    SELECT pulocationid, tpep_pickup_datetime AS t,
           t - lag(t) OVER (PARTITION BY pulocationid ORDER BY t) > INTERVAL 15 MINUTE AS breaks
    FROM trips
    WHERE pulocationid IS NOT NULL AND t IS NOT NULL
)
SELECT pulocationid, min(t) AS spell_start, max(t) AS spell_end, count(*) AS pickups
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY pulocationid ORDER BY t) AS spell
    FROM gaps
)
GROUP BY pulocationid, spell
