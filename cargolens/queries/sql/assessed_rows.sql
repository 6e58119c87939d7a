-- Every raw row with the first cleaning rule that it breaks.
-- uses: keyed_raw, parse_shipment_dates, profit_bounds
SELECT
    *,
    min(row_id) OVER order_line AS first_row_id,
    CASE
        WHEN row_id > min(row_id) OVER order_line THEN 'duplicate'
        WHEN order_date IS NULL OR shipping_date IS NULL THEN 'missing_required'
        WHEN sales IS NULL OR order_item_product_price IS NULL THEN 'missing_required'
        WHEN profit_per_order IS NULL THEN 'missing_profit'
        WHEN profit_per_order < (SELECT lower_bound FROM profit_bounds) THEN 'profit_outlier'
        WHEN profit_per_order > (SELECT upper_bound FROM profit_bounds) THEN 'profit_outlier'
        WHEN profit_per_order >= sales THEN 'bad_margin'
        WHEN order_date_parsed IS NULL OR shipping_date_parsed IS NULL THEN 'unparsed_date'
        WHEN NOT dates_valid THEN 'shipped_before_order'
    END AS reason
FROM keyed_raw
JOIN parse_shipment_dates USING (row_id)
WINDOW order_line AS (PARTITION BY order_id, customer_id, product_card_id)
