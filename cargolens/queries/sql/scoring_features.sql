WITH checked AS (
    SELECT DISTINCT ON (request_id)
        *,
        CASE
            WHEN (sales BETWEEN 1 AND 1e9) IS NOT TRUE THEN 'sales'
            WHEN isfinite(profit_per_order) IS NOT TRUE THEN 'profit_per_order'
            WHEN (order_item_quantity BETWEEN 1 AND 1000) IS NOT TRUE THEN 'order_item_quantity'
            WHEN (isfinite(order_item_product_price) AND order_item_product_price >= 1) IS NOT TRUE
                THEN 'order_item_product_price'
            WHEN (discount_percent BETWEEN 0 AND 100) IS NOT TRUE THEN 'discount_percent'
            WHEN (
                shipping_mode IN ('Standard Class', 'Second Class', 'First Class', 'Same Day')
            ) IS NOT TRUE THEN 'shipping_mode'
        END AS problem
    FROM scoring_requests
),
inputs AS (
    SELECT
        request_id,
        (shipping_mode = 'Standard Class')::DOUBLE AS mode_standard,
        profit_per_order,
        profit_per_order / (order_item_quantity + 1e-5) AS profit_per_quantity,
        profit_per_order / (sales + 1e-5) AS order_item_profit_ratio,
        coalesce(day(ship_date), 1)::DOUBLE AS order_day,
        discount_percent / 100 * order_item_quantity AS effective_discount,
        (shipping_mode = 'Second Class')::DOUBLE AS mode_second,
        discount_percent / 100 AS order_item_discount_rate,
        coalesce(month(ship_date), 1)::DOUBLE AS order_month,
        sales,
        coalesce(profit_per_order / nullif(profit_per_quantity + 1e-5, 0), 0)
            AS profit_over_quantity,
        effective_discount / (order_item_discount_rate + 1e-5) AS discount_ratio
    FROM checked
    WHERE problem IS NULL
)
SELECT request_id, problem IS NULL AS valid, problem, inputs.* EXCLUDE (request_id)
FROM checked
LEFT JOIN inputs USING (request_id)
