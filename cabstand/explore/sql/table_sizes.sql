SELECT 'trips' AS table_name, count(*) AS row_count FROM trips
UNION ALL SELECT 'trip_reissues', count(*) FROM trip_reissues
UNION ALL SELECT 'legacy_trips', count(*) FROM legacy_trips
UNION ALL SELECT 'trip_csv_lines', count(*) FROM trip_csv_lines
UNION ALL SELECT 'taxi_zone', count(*) FROM taxi_zone
UNION ALL SELECT 'zone_csv_lines', count(*) FROM zone_csv_lines
UNION ALL SELECT 'load_runs', count(*) FROM load_runs
