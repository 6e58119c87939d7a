-- uses: star_sizes
SELECT 'staging' AS layer, 'raw' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after
FROM raw_shipments
UNION ALL
SELECT 'dw', table_name, row_count, 0 FROM star_sizes
