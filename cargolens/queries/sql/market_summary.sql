-- uses: opening_view
SELECT
    market,
    sum(sales) AS total_sales,
    sum(profit_per_order) AS total_profit,
    count(order_item_quantity) AS order_count,
    sum(delivery_status_binary)::BIGINT AS delayed_count,
    delayed_count / count(*) AS delay_rate,
    round_even(delay_rate * 100, 0) / 100 AS delay_rate_rounded
FROM opening_view
GROUP BY market
