SELECT source_file, count(*) AS trips_count,
       ((count(*) * 100000 // (SELECT count(*) FROM trips) + 5) // 10) / 100 AS perc_trips
FROM trips
GROUP BY 1
