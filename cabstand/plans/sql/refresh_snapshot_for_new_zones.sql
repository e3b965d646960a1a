SELECT puborough, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_after
FROM (
    SELECT puborough, false AS is_new FROM joined_trips
    UNION ALL
    SELECT p.borough, true
    FROM trips
    LEFT JOIN csv_zones p ON p.locationid = pulocationid
    LEFT JOIN csv_zones d ON d.locationid = dolocationid
)
GROUP BY puborough
