-- uses: opening_view
SELECT
    market,
    shipping_mode,
    month,
    count(*) AS total_orders,
    sum(sales) AS total_sales,
    sum(profit_per_order) AS total_profit,
    count(*) FILTER (delivery_status_binary = 1) AS delayed,
    (total_orders - delayed) / total_orders AS on_time_rate,
    count(DISTINCT customer_key) AS customers
FROM opening_view
GROUP BY CUBE (market, shipping_mode, month)
HAVING count(*) > 0
