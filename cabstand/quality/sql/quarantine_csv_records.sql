SELECT file_name, line_no,
       CASE WHEN NOT header_ok THEN 'header'
            WHEN len(fields) <> 19 THEN 'field_count'
            WHEN unfit_column IS NOT NULL THEN 'field_value' END AS reason,
       if(reason = 'field_value', unfit_column, NULL) AS column_name, raw_line
FROM csv_records
WHERE record_no >= 0 AND reason IS NOT NULL
