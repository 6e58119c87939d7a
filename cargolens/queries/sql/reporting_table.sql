-- uses: load_warehouse
SELECT
    fact.* REPLACE (coalesce(nullif(delivery_status_binary, -1), 0) AS delivery_status_binary),
    market,
    shipping_mode,
    customer_segment,
    order_date
FROM load_warehouse AS fact
JOIN dim_market USING (market_key)
JOIN dim_shipping USING (shipping_key)
JOIN dim_customer USING (customer_key)
JOIN dim_time USING (date_key)
