-- Every row of the star as JSON. A fact names its members by their natural keys.
-- uses: load_warehouse
WITH fact AS (
    SELECT f.* REPLACE (
        e.customer_id AS customer_key,
        e.product_card_id AS product_key,
        e.market AS market_key,
        e.payment_type AS payment_key,
        [e.shipping_mode, e.order_city, e.order_state] AS shipping_key,
        e.weather_join_key AS weather_key
    ), [e.order_id, e.customer_id, e.product_card_id] AS line
    FROM load_warehouse AS f
    JOIN enrich_shipments AS e USING (row_id)
)
SELECT table_name, key_column, (content ->> key_column)::BIGINT AS key, natural_key, content
FROM (
    SELECT 'fact_shipments', 'row_id', line, to_json(t) FROM fact AS t
    UNION ALL
    SELECT 'dim_customer', 'customer_key', [customer_id], to_json(t) FROM dim_customer AS t
    UNION ALL
    SELECT 'dim_product', 'product_key', [product_card_id], to_json(t) FROM dim_product AS t
    UNION ALL
    SELECT 'dim_market', 'market_key', [market], to_json(t) FROM dim_market AS t
    UNION ALL
    SELECT 'dim_payment', 'payment_key', [payment_type], to_json(t) FROM dim_payment AS t
    UNION ALL
    SELECT 'dim_shipping', 'shipping_key', [shipping_mode, order_city, order_state], to_json(t)
    FROM dim_shipping AS t
    UNION ALL
    SELECT 'dim_weather', 'weather_key', [weather_join_key], to_json(t) FROM dim_weather AS t
    UNION ALL
    SELECT 'dim_time', 'date_key', [order_date::VARCHAR], to_json(t) FROM dim_time AS t
) AS described(table_name, key_column, natural_key, content)
