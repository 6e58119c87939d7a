-- uses: opening_view
SELECT
    *,
    order_count / nullif(sum(order_count) OVER (), 0) AS order_share,
    row_number() OVER (ORDER BY order_count DESC, customer_segment)::INT AS volume_rank
FROM (
    SELECT
        customer_segment,
        sum(sales) AS total_sales,
        sum(profit_per_order) AS total_profit,
        count(order_item_quantity) AS order_count
    FROM opening_view
    WHERE customer_segment IS NOT NULL
    GROUP BY ALL
)
