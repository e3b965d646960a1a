SELECT pulocationid,
       round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue
FROM trips
GROUP BY ALL
ORDER BY total_revenue DESC NULLS FIRST
