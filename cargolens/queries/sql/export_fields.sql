-- Every field of every well-formed line: its value and the kind of that value.
-- uses: export_data_lines
SELECT
    * REPLACE (CASE WHEN kind <> 'null' THEN value END AS value)
FROM (
    SELECT
        line_id,
        file_name,
        position,
        column_name,
        is_number,
        CASE
            WHEN starts_with(fields[position], '"') THEN replace(fields[position][2:-2], '""', '"')
            ELSE coalesce(fields[position], '')
        END AS value,
        CASE
            WHEN value IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'null'
            WHEN regexp_full_match(value, '[+-]?\d+') THEN 'integer'
            WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'decimal'
            ELSE 'text'
        END AS kind
    FROM (SELECT *, unnest(range(1, 42)) AS position FROM export_data_lines WHERE well_formed)
    JOIN source_columns USING (position)
)
