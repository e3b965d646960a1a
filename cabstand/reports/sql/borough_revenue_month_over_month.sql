WITH months AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, puborough,
           round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2) AS revenue
    FROM joined_trips
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT m.pickup_month, m.puborough, m.revenue::DOUBLE AS total_revenue,
       p.revenue::DOUBLE AS previous_revenue,
       (m.revenue - p.revenue)::DOUBLE / nullif(abs(p.revenue), 0)::DOUBLE AS growth,
       sum(m.revenue) OVER (
           PARTITION BY m.puborough, year(m.pickup_month) ORDER BY m.pickup_month
       )::DOUBLE AS year_to_date
FROM months m
LEFT JOIN months p ON p.puborough IS NOT DISTINCT FROM m.puborough
    AND p.pickup_month = m.pickup_month - INTERVAL 1 MONTH
