-- uses: reporting_table
SELECT
    row_id,
    market,
    shipping_mode,
    customer_segment,
    order_date,
    sales,
    profit_per_order,
    order_item_quantity,
    delivery_status_binary
FROM reporting_table
WHERE market IN ('Avrenia', 'Dovrath')
    AND shipping_mode IN ('Standard Class', 'Second Class')
    AND order_date BETWEEN DATE '2022-11-01' AND DATE '2023-02-28'
