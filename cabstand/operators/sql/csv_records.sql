-- Every non-empty line; record_no is -1 for a header. unfit_column is the first that does not fit.
WITH layout AS (
    SELECT list(column_name) AS names, list(column_type) AS types
    FROM (DESCRIBE SELECT * EXCLUDE (source_file, file_row) FROM trips)
), numbered AS (
    SELECT *, string_split(raw_line, ',') AS fields,
           (SELECT names FROM layout) AS names, (SELECT types FROM layout) AS types,
           row_number() OVER in_file - 2 AS record_no, first(raw_line) OVER in_file AS header
    FROM trip_csv_lines
    WHERE raw_line <> ''
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
)
SELECT file_name, line_no, raw_line, fields, record_no, header,
       lower(header) = array_to_string(names, ',') AS header_ok,
       [names[i] FOR i IN range(1, 20) IF fields[i] NOT IN ('', 'NA', 'N/A') AND NOT CASE types[i]
           WHEN 'VARCHAR' THEN true
           WHEN 'DOUBLE' THEN regexp_full_match(fields[i], '-?[0-9]+(\.[0-9]+)?')
           WHEN 'TIMESTAMP' THEN fields[i] IS NOT DISTINCT FROM
               strftime(try_strptime(fields[i], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
           ELSE regexp_full_match(fields[i], '-?[0-9]{1,9}(\.0+)?')
       END][1] AS unfit_column
FROM numbered
