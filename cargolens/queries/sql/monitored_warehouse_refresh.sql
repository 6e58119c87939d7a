-- uses: ingest_raw_csv, gate_verdicts
-- reruns: gate_verdicts with raw_shipments = ingest_raw_csv
SELECT 1 AS run, * FROM gate_verdicts
UNION ALL
SELECT 2, * FROM gate_verdicts_rerun
