WITH judged AS (
    SELECT *, record_no >= 0 AND (len(fields) <> 19 OR unfit_column IS NOT NULL) AS is_bad
    FROM (SELECT DISTINCT file_name FROM trip_csv_lines)
    LEFT JOIN csv_records USING (file_name)
)
SELECT file_name,
       count(*) FILTER (record_no >= 0) AS record_count,
       count(*) FILTER (is_bad) AS bad_records,
       min(line_no) FILTER (is_bad) AS first_bad_line,
       CASE WHEN file_name NOT LIKE '%.csv' AND file_name NOT LIKE '%.csv.gz' THEN 'bad_name'
            WHEN bool_or(header_ok) IS NOT TRUE THEN 'bad_header'
            WHEN bool_or(is_bad) THEN 'bad_record'
            ELSE 'ok' END AS verdict
FROM judged
GROUP BY file_name
