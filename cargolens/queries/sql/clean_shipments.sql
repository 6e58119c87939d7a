-- uses: assessed_rows
SELECT
    * EXCLUDE (
        order_date, shipping_date, dates_valid, delivery_time, weather_join_key,
        first_row_id, reason
    ) REPLACE (
        CASE
            WHEN upper(payment_type) IN ('CASH', 'DEBIT', 'PAYMENT', 'TRANSFER')
            THEN upper(payment_type)
        END AS payment_type
    ),
    CASE WHEN label = trunc(label) THEN TRY_CAST(label AS INT) END AS delivery_status_binary,
    delivery_time,
    weather_join_key
FROM assessed_rows
WHERE reason IS NULL
