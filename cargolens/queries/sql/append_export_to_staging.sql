-- uses: finite_raw, ingest_raw_csv
SELECT * FROM finite_raw
UNION ALL
SELECT * REPLACE (row_id + (SELECT coalesce(max(row_id), 0) FROM finite_raw) AS row_id)
FROM ingest_raw_csv
