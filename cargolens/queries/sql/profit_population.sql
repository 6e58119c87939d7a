-- The order lines on which the profit quartiles are measured.
-- uses: dedup_order_lines
SELECT profit_per_order AS profit, sales
FROM dedup_order_lines
WHERE order_date IS NOT NULL
    AND shipping_date IS NOT NULL
    AND sales IS NOT NULL
    AND order_item_product_price IS NOT NULL
    AND profit_per_order IS NOT NULL
