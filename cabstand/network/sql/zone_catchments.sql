WITH RECURSIVE routes AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS m,
           pulocationid AS a, dolocationid AS b, count(*) AS n
    FROM trips
    WHERE m IS NOT NULL AND a <> b
    GROUP BY ALL
), links AS (
    SELECT m, a, first(b ORDER BY n DESC, b) AS b FROM routes GROUP BY m, a
), both_ways AS (
    SELECT m, a, b FROM links UNION SELECT m, b, a FROM links
), connected (m, id, other) AS (
    SELECT m, id, id FROM (SELECT DISTINCT m, unnest([a, b]) AS id FROM routes)
    UNION
    SELECT c.m, c.id, w.b FROM connected c JOIN both_ways w ON w.m = c.m AND w.a = c.other
)
SELECT c.m AS pickup_month, c.id AS locationid, l.b AS main_destination,
       min(c.other) AS catchment_id, count(*) AS catchment_size
FROM connected c LEFT JOIN links l ON l.m = c.m AND l.a = c.id
GROUP BY ALL
