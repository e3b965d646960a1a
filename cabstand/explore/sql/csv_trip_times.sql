SELECT file_name, line_no, tpep_pickup_datetime, tpep_dropoff_datetime FROM csv_trips
