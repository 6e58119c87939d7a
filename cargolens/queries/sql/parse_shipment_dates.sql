-- uses: written_dates
SELECT
    row_id,
    ordered.day AS order_date_parsed,
    shipped.day AS shipping_date_parsed,
    coalesce(shipped.day >= ordered.day, false) AS dates_valid,
    CASE WHEN shipped.day >= ordered.day THEN shipped.day - ordered.day END::INT AS delivery_time,
    shipped.day::VARCHAR || '_' || order_state AS weather_join_key
FROM raw_shipments
LEFT JOIN written_dates AS ordered ON ordered.written = order_date
LEFT JOIN written_dates AS shipped ON shipped.written = shipping_date
