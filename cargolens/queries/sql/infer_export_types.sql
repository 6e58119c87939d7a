-- uses: export_fields
SELECT
    column_name,
    source_columns.position,
    count(*) FILTER (kind = 'null') AS nulls,
    count(*) FILTER (kind = 'integer') AS integers,
    count(*) FILTER (kind = 'decimal') AS decimals,
    count(*) FILTER (kind = 'text') AS texts,
    CASE
        WHEN texts > 0 THEN 'string'
        WHEN integers > 0 AND nulls = 0 AND decimals = 0 THEN 'bigint'
        ELSE 'double'
    END AS inferred_type
FROM source_columns
LEFT JOIN export_fields USING (column_name)
GROUP BY column_name, source_columns.position
