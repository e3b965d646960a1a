SELECT min(source_file) AS source_file,
       first(file_row ORDER BY trips.source_file, file_row) AS file_row,
       * EXCLUDE (source_file, file_row), count(*) AS copies
FROM trips
GROUP BY ALL
