SELECT dolocationid, max(total_amount) AS highest_fee,
       max(passenger_count) AS highest_passenger_count
FROM trips
GROUP BY ALL
