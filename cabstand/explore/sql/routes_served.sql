SELECT DISTINCT pulocationid, dolocationid FROM trips
