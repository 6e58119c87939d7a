-- uses: ingest_raw_csv
-- reruns: recovered_weather with raw_shipments = ingest_raw_csv
SELECT * FROM recovered_weather_rerun
