-- The exact counts that the size estimates approximate. A value with a null part is not counted.
-- uses: keyed_raw, parse_shipment_dates
UNPIVOT (
    SELECT
        count(DISTINCT order_id || '/' || customer_id || '/' || product_card_id) AS order_lines,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT product_card_id) AS products,
        count(DISTINCT (shipping_mode, order_city, order_state))
            FILTER (shipping_mode || order_city || order_state IS NOT NULL) AS lanes,
        count(DISTINCT weather_join_key) AS weather_keys,
        count(DISTINCT (round_even(latitude * 1e6, 0), round_even(longitude * 1e6, 0)))
            FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS coordinates
    FROM keyed_raw
    JOIN parse_shipment_dates USING (row_id)
) ON COLUMNS(*) INTO NAME entity VALUE size
