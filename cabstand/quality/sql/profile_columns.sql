WITH layout AS (
    SELECT (row_number() OVER () - 1)::INTEGER AS column_no, column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE SELECT * EXCLUDE (source_file, file_row) FROM trips)
), counts AS (
    SELECT source_file, count(*) AS row_count, count(COLUMNS(* EXCLUDE (source_file, file_row)))
    FROM trips
    GROUP BY source_file
)
SELECT source_file, column_no, column_name, data_type, row_count, non_null_count
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (source_file, row_count))
    INTO NAME column_name VALUE non_null_count
)
JOIN layout USING (column_name)
