SELECT source_file, file_row,
       round(TRY_CAST(total_amount AS DECIMAL(38, 6)), 2)::DOUBLE AS rounded_total
FROM trips
