-- uses: ingest_raw_csv
-- reruns: described_facts with raw_shipments = ingest_raw_csv
SELECT * FROM described_facts_rerun
