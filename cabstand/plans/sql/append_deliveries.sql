WITH copies AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS earlier, count(*) AS stored
    FROM (
        SELECT * EXCLUDE (file_row), false AS is_new FROM trips
        UNION ALL
        SELECT * EXCLUDE (issued_at), true FROM trip_reissues
    )
    GROUP BY ALL
)
SELECT source_file, sum(earlier)::BIGINT AS rows_before,
       sum(stored - earlier)::BIGINT AS rows_appended, sum(stored)::BIGINT AS rows_after,
       count(*) AS distinct_trips
FROM copies
GROUP BY source_file
