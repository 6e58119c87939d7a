-- The fact rows with the main attributes of their members.
-- uses: load_warehouse
SELECT
    row_id,
    customer_key,
    product_key,
    market_key,
    payment_key,
    shipping_key,
    weather_key,
    date_key,
    sales,
    profit_per_order,
    delivery_time,
    delivery_status_binary,
    customer_id,
    customer_segment,
    product_card_id,
    market,
    payment_type,
    shipping_mode,
    temp
FROM load_warehouse
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
JOIN dim_market USING (market_key)
JOIN dim_payment USING (payment_key)
JOIN dim_shipping USING (shipping_key)
JOIN dim_weather USING (weather_key)
