-- uses: dim_customer, dim_product, dim_market, dim_payment, dim_shipping, dim_weather, dim_time
SELECT
    row_id,
    customer_key,
    product_key,
    market_key,
    payment_key,
    shipping_key,
    weather_key,
    date_key,
    order_item_quantity,
    order_item_discount,
    order_item_discount_rate,
    order_item_product_price,
    order_item_profit_ratio,
    order_profit_per_order,
    profit_per_order,
    sales,
    sales_per_customer,
    order_status,
    delivery_time,
    delivery_status_binary,
    label
FROM enrich_shipments AS source
JOIN dim_customer ON dim_customer.customer_id IS NOT DISTINCT FROM source.customer_id
JOIN dim_product ON dim_product.product_card_id IS NOT DISTINCT FROM source.product_card_id
JOIN dim_market ON dim_market.market IS NOT DISTINCT FROM source.market
JOIN dim_payment ON dim_payment.payment_type IS NOT DISTINCT FROM source.payment_type
JOIN dim_shipping
    ON dim_shipping.shipping_mode IS NOT DISTINCT FROM source.shipping_mode
    AND dim_shipping.order_city IS NOT DISTINCT FROM source.order_city
    AND dim_shipping.order_state IS NOT DISTINCT FROM source.order_state
JOIN dim_weather ON dim_weather.weather_join_key IS NOT DISTINCT FROM source.weather_join_key
JOIN dim_time ON dim_time.order_date = shipping_date_parsed
