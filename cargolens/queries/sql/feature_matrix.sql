-- uses: clean_shipments
SELECT
    *,
    coalesce(profit_per_order / nullif(profit_per_quantity + 1e-5, 0), 0) AS profit_over_quantity,
    coalesce(effective_discount / nullif(order_item_discount_rate + 1e-5, 0), 0) AS discount_ratio
FROM (
    SELECT
        row_id,
        (delivery_status_binary = 1)::INT AS is_delayed,
        (shipping_mode IS NOT DISTINCT FROM 'Standard Class')::DOUBLE AS mode_standard,
        profit_per_order,
        coalesce(profit_per_order / nullif(order_item_quantity, 0), 0) AS profit_per_quantity,
        coalesce(order_item_profit_ratio, 0) AS order_item_profit_ratio,
        day(shipping_date_parsed)::DOUBLE AS order_day,
        coalesce(order_item_discount_rate * order_item_quantity, 0) AS effective_discount,
        (shipping_mode IS NOT DISTINCT FROM 'Second Class')::DOUBLE AS mode_second,
        coalesce(order_item_discount_rate, 0) AS order_item_discount_rate,
        month(shipping_date_parsed)::DOUBLE AS order_month,
        sales
    FROM clean_shipments
    WHERE delivery_status_binary IN (-1, 0, 1)
)
