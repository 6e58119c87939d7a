-- uses: load_warehouse, market_delay_rate
SELECT
    row_id,
    delivery_status_binary AS is_delayed,
    order_item_quantity,
    order_item_discount_rate,
    order_item_profit_ratio,
    sales,
    profit_per_order,
    order_item_product_price,
    sales / nullif(order_item_quantity, 0) AS sales_per_quantity,
    profit_per_order / nullif(order_item_quantity, 0) AS profit_per_quantity,
    year AS order_year,
    month AS order_month,
    day AS order_day,
    order_date,
    (month >= 11)::INT AS is_peak_month,
    customer_segment,
    product_price,
    department_name,
    shipping_mode,
    market,
    order_region,
    market_delayed_rate,
    temp,
    humidity
FROM load_warehouse
JOIN dim_time USING (date_key)
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
JOIN dim_shipping USING (shipping_key)
JOIN dim_market USING (market_key)
JOIN dim_weather USING (weather_key)
LEFT JOIN market_delay_rate USING (market)
