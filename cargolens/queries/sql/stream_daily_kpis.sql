-- uses: clean_shipments
SELECT
    shipping_date_parsed AS ship_date,
    market,
    count(*) AS total_orders,
    sum(sales) AS total_sales,
    sum(profit_per_order) AS total_profit,
    count(*) FILTER (delivery_status_binary = 1) AS delayed,
    (total_orders - delayed) / total_orders AS on_time_rate
FROM clean_shipments
WHERE market IS NOT NULL AND shipping_mode IS NOT NULL
GROUP BY ship_date, market
