SELECT nullif(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}'), '') AS source_month,
       count(*) AS trips_count,
       round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2)::DOUBLE AS total_revenue
FROM (
    SELECT source_file, total_amount FROM trips
    UNION ALL SELECT source_file, total_amount FROM legacy_trips
    UNION ALL SELECT file_name, total_amount FROM csv_trips
)
GROUP BY 1
