SELECT if(COLUMNS(*)::VARCHAR LIKE '%nan' AND typeof(COLUMNS(*)) = 'DOUBLE', NULL, COLUMNS(*))
FROM legacy_trips
