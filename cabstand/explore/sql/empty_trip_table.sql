SELECT * FROM trips WHERE false
