SELECT source_file, issued_at, count(*) AS trips_count,
       max(nullif(total_amount, 'NaN')) AS highest_fee
FROM trip_reissues
GROUP BY ALL
