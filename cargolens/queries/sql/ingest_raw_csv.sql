-- uses: export_rows
SELECT * EXCLUDE (file_name) FROM export_rows
