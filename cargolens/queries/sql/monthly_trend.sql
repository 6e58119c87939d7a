-- uses: opening_view
SELECT
    month,
    sum(sales) AS total_sales,
    sum(profit_per_order) AS total_profit,
    avg(delivery_status_binary) AS delay_rate,
    count(order_item_quantity) AS order_count
FROM opening_view
GROUP BY month
