-- uses: opening_view
SELECT
    shipping_mode,
    avg(sales) AS avg_sales,
    avg(profit_per_order) AS avg_profit,
    count(order_item_quantity) AS order_count,
    sum(sales) / nullif(sum(order_item_quantity), 0) AS sales_per_item
FROM opening_view
GROUP BY shipping_mode
