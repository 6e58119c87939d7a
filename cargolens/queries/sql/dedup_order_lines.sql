-- uses: keyed_raw
SELECT *, count(*) OVER order_line AS copies
FROM keyed_raw
WINDOW order_line AS (PARTITION BY order_id, customer_id, product_card_id)
QUALIFY row_id = min(row_id) OVER order_line
