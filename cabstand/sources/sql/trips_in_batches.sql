SELECT *, (row_number() OVER (PARTITION BY source_file ORDER BY file_row) - 1) // 200000 AS batch_no
FROM trips
