SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_copies,
       count(*) FILTER (is_new) AS new_copies
FROM (
    SELECT * EXCLUDE (file_row), false AS is_new
    FROM trips
    WHERE source_file IN (SELECT source_file FROM trip_reissues)
    UNION ALL
    SELECT * EXCLUDE (issued_at), true FROM newest_reissues
)
GROUP BY ALL
HAVING old_copies <> new_copies
