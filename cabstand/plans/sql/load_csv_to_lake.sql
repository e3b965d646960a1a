SELECT 'raw/' || regexp_replace(file_name, '\.csv(\.gz)?$', '.parquet') AS lake_object,
       * EXCLUDE (file_name, line_no, record_no, flag_as_written)
         REPLACE (flag_as_written AS store_and_fwd_flag)
FROM csv_trips
