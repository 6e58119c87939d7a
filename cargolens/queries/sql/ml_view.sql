-- uses: load_warehouse
SELECT
    row_id,
    label AS target_otd,
    order_item_quantity,
    sales,
    customer_segment,
    category_name AS product_category,
    market,
    shipping_mode,
    temp AS weather_temp,
    humidity AS weather_humidity
FROM load_warehouse
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
JOIN dim_market USING (market_key)
JOIN dim_shipping USING (shipping_key)
JOIN dim_weather USING (weather_key)
