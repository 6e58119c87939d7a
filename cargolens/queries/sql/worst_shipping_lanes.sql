-- uses: clean_shipments
SELECT
    shipping_mode,
    row_number() OVER (
        PARTITION BY shipping_mode ORDER BY delay_rate DESC, known DESC, order_state, order_city
    )::INT AS lane_rank,
    * EXCLUDE (shipping_mode)
FROM (
    SELECT
        shipping_mode,
        order_city,
        order_state,
        count(delivery_status_binary) AS known,
        count(*) FILTER (delivery_status_binary = 1) AS delayed,
        delayed / nullif(known, 0) AS delay_rate
    FROM clean_shipments
    WHERE shipping_mode IS NOT NULL AND order_city IS NOT NULL AND order_state IS NOT NULL
    GROUP BY shipping_mode, order_city, order_state
    HAVING known >= 10
)
QUALIFY lane_rank <= 10
