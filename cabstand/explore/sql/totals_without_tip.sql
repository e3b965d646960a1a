SELECT source_file, file_row, total_amount - tip_amount AS without_tip FROM trips
