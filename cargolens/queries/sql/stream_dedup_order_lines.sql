-- uses: dedup_order_lines
SELECT row_id, order_id, customer_id, product_card_id, sales, profit_per_order, label, copies
FROM dedup_order_lines
