WITH editions AS (
    SELECT locationid, is_new, count(*) AS n, list_sort(list(DISTINCT borough)) AS boroughs,
           list_sort(list((borough, zone_name, service_zone))) AS entries
    FROM (SELECT *, false AS is_new FROM taxi_zone UNION ALL SELECT *, true FROM csv_zones)
    WHERE locationid IS NOT NULL
    GROUP BY 1, 2
), changes AS (
    SELECT locationid,
           CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'dropped'
                WHEN a.boroughs IS DISTINCT FROM b.boroughs THEN 'moved'
                WHEN a.n <> b.n THEN 'repeated' ELSE 'relabelled' END AS change
    FROM (FROM editions WHERE NOT is_new) a
    FULL JOIN (FROM editions WHERE is_new) b USING (locationid)
    WHERE a.entries IS DISTINCT FROM b.entries
)
SELECT *, (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS pickups,
       (SELECT count(*) FROM trips WHERE dolocationid = locationid) AS dropoffs
FROM changes
