SELECT t.*, p.borough AS puborough, p.zone_name AS puzone,
       d.borough AS doborough, d.zone_name AS dozone, p.service_zone
FROM trip_reissues t
LEFT JOIN taxi_zone p ON p.locationid = t.pulocationid
LEFT JOIN taxi_zone d ON d.locationid = t.dolocationid
