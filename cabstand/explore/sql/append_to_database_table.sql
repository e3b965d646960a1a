SELECT if(COLUMNS(*)::VARCHAR LIKE '%nan' AND typeof(COLUMNS(*)) = 'DOUBLE', NULL, COLUMNS(*))
FROM (
    SELECT * FROM conformed_legacy_trips
    UNION ALL
    SELECT * EXCLUDE (issued_at) FROM trip_reissues
)
