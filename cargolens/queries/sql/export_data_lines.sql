-- The export lines that are neither empty nor a header, and whether each is well formed.
-- uses: source_columns
SELECT
    *,
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
    regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
    well_quoted AND len(fields) <= 41 AS well_formed
FROM export_lines
WHERE line_text <> ''
    AND line_text <> (SELECT string_agg(column_name, ',' ORDER BY position) FROM source_columns)
