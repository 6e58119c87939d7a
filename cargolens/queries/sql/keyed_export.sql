-- Export rows with the three ids of an order line as integer text.
-- uses: ingest_raw_csv
SELECT * REPLACE (
    TRY_CAST(trunc(order_id) AS BIGINT)::VARCHAR AS order_id,
    TRY_CAST(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id,
    TRY_CAST(trunc(product_card_id) AS BIGINT)::VARCHAR AS product_card_id
)
FROM ingest_raw_csv
