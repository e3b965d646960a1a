WITH ids (id) AS (
    SELECT locationid FROM taxi_zone
    UNION SELECT pulocationid FROM trips
    UNION SELECT dolocationid FROM trips
), counted AS (
    SELECT id AS locationid,
           (SELECT count(*) FROM taxi_zone z WHERE z.locationid = id) AS lookup_rows,
           (SELECT count(*) FROM trips WHERE pulocationid = id) AS pickups,
           (SELECT count(*) FROM trips WHERE dolocationid = id) AS dropoffs
    FROM ids
    WHERE id IS NOT NULL
)
SELECT *, CASE WHEN lookup_rows = 0 THEN 'missing' WHEN lookup_rows > 1 THEN 'repeated'
               WHEN pickups = 0 AND dropoffs = 0 THEN 'unused' ELSE 'ok' END AS status
FROM counted
