-- uses: finite_raw
SELECT row_id, column_name, 'too_long' AS problem
FROM finite_raw
UNPIVOT (value FOR column_name IN (
    payment_type, category_name, customer_city, customer_country, customer_segment, customer_state,
    department_name, market, order_city, order_country, order_date, order_region, order_state,
    order_status, product_name, shipping_date, shipping_mode
))
WHERE length(value) > CASE
    WHEN column_name IN ('order_date', 'shipping_date', 'product_name') THEN 255
    WHEN column_name IN ('category_name', 'customer_city', 'customer_country') THEN 100
    WHEN column_name IN ('department_name', 'order_city', 'order_country') THEN 100
    ELSE 50
END
UNION ALL
SELECT row_id, column_name, 'too_large'
FROM finite_raw
UNPIVOT (value FOR column_name IN (
    order_item_discount_rate, order_item_profit_ratio, sales, sales_per_customer, profit_per_order,
    order_profit_per_order, order_item_discount, order_item_product_price, product_price
))
WHERE abs(value) >= CASE
    WHEN column_name IN ('order_item_discount_rate', 'order_item_profit_ratio') THEN 10
    ELSE 1e11
END
UNION ALL
SELECT row_id, column_name, 'missing'
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NULL FROM finite_raw)
UNPIVOT (
    absent FOR column_name IN (customer_id, product_card_id, market, payment_type, shipping_mode)
)
WHERE absent
