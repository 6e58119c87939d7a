-- uses: enrich_shipments
SELECT
    row_id,
    order_id,
    customer_id,
    product_card_id,
    payment_type,
    order_date_parsed,
    shipping_date_parsed,
    delivery_time,
    delivery_status_binary,
    weather_join_key,
    sales,
    profit_per_order,
    latitude,
    longitude,
    temp,
    humidity,
    weather
FROM enrich_shipments
