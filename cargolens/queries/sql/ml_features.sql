-- uses: ml_extract
SELECT
    * EXCLUDE (order_date) REPLACE (
        greatest(is_delayed, 0) AS is_delayed,
        coalesce(order_item_quantity, 0) AS order_item_quantity,
        coalesce(order_item_discount_rate, 0) AS order_item_discount_rate,
        coalesce(order_item_profit_ratio, 0) AS order_item_profit_ratio,
        coalesce(sales_per_quantity, 0) AS sales_per_quantity,
        coalesce(profit_per_quantity, 0) AS profit_per_quantity,
        coalesce(product_price, 0) AS product_price,
        coalesce(market_delayed_rate, 0) AS market_delayed_rate,
        coalesce(temp, 0) AS temp,
        coalesce(humidity, 0) AS humidity
    ),
    (isodow(order_date) >= 6)::INT AS is_weekend,
    coalesce(order_item_product_price * order_item_quantity, 0) AS total_value,
    coalesce(order_item_discount_rate * order_item_quantity, 0) AS effective_discount,
    coalesce(order_item_product_price / nullif(total_value, 0), 0) AS price_ratio_vs_total,
    (coalesce(temp, 0) >= 30)::INT AS is_hot,
    (coalesce(temp, 0) <= 10)::INT AS is_cold
FROM ml_extract
WHERE is_delayed IN (-1, 0, 1)
