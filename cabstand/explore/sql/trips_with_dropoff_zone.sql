SELECT trips.*, borough AS doborough, zone_name AS dozone
FROM trips LEFT JOIN taxi_zone ON locationid = dolocationid
