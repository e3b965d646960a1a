SELECT trips.*, borough AS puborough, zone_name AS puzone, service_zone
FROM trips LEFT JOIN taxi_zone ON locationid = pulocationid
