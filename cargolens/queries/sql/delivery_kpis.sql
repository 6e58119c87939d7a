-- uses: opening_view
SELECT
    count(*) AS total_orders,
    coalesce(sum(sales), 0) AS total_sales,
    coalesce(sum(profit_per_order), 0) AS total_profit,
    count(*) FILTER (delivery_status_binary = 1) AS delayed,
    (total_orders - delayed) / nullif(total_orders, 0) AS on_time_rate
FROM opening_view
