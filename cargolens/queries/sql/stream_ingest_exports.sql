-- uses: export_rows
SELECT * EXCLUDE (row_id) FROM export_rows
