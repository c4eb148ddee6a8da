SELECT file_name, rows, bad_date_rows, fractional_quantity_rows
FROM file_status WHERE bad_date_rows > 0 OR fractional_quantity_rows > 0
