SELECT * FROM trip_reissues
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY source_file)
