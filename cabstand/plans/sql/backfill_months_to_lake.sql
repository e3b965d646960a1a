SELECT 'yellow_taxi_external_' || replace(source_month, '-', '_') AS table_name,
       * EXCLUDE (source_file, file_row)
FROM (SELECT regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') AS source_month, * FROM trips)
WHERE source_month BETWEEN '2024-01' AND '2024-12'
