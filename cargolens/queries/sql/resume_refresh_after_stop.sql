-- uses: ingest_raw_csv
-- reruns: refresh_inventory with raw_shipments = ingest_raw_csv
SELECT
    *,
    CASE WHEN table_name IN ('raw', 'cleaned', 'enriched') THEN 1 ELSE 2 END AS written_by_run
FROM refresh_inventory_rerun
