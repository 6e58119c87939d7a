-- The dashboard's sales, profit and quantity values, one per row.
-- uses: opening_view
SELECT market, measure, value
FROM opening_view
UNPIVOT INCLUDE NULLS (value FOR measure IN (sales, profit_per_order, order_item_quantity))
