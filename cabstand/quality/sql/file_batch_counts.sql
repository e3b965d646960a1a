WITH files (file_format, file_name, row_count, batch) AS (
    SELECT 'parquet', source_file, count(*), 200000 FROM trips GROUP BY 2
    UNION ALL
    SELECT 'csv', file_name, greatest(count(*) FILTER (raw_line <> '') - 1, 0), 100000
    FROM trip_csv_lines GROUP BY 2
)
SELECT file_format, file_name, row_count, ceil(row_count / batch)::BIGINT AS batch_count,
       row_count - greatest(batch_count - 1, 0) * batch AS last_batch_rows
FROM files
