-- uses: export_fields
SELECT
    line_id,
    file_name,
    line_text,
    CASE
        WHEN NOT well_quoted THEN 'bad_quote'
        WHEN NOT well_formed THEN 'too_many_fields'
        ELSE 'text_in_number_field'
    END AS fault
FROM export_data_lines
WHERE NOT well_formed
    OR line_id IN (SELECT line_id FROM export_fields WHERE is_number AND kind = 'text')
