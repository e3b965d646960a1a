SELECT source_file, file_row, TRY_CAST(total_amount AS DECIMAL(38, 6)) AS exact_total FROM trips
