SELECT *, (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS pickups FROM csv_zones
