SELECT * FROM legacy_trips
