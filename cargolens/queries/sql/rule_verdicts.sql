-- Whether each raw row obeys each validity rule; null where it lacks the rule's inputs.
-- uses: finite_raw, parse_shipment_dates
SELECT
    row_id,
    profit_per_order < sales AS margin,
    CASE WHEN order_date IS NOT NULL THEN order_date_parsed IS NOT NULL END AS order_date_format,
    CASE
        WHEN shipping_date IS NOT NULL THEN shipping_date_parsed IS NOT NULL
    END AS shipping_date_format,
    shipping_date_parsed >= order_date_parsed AS date_order,
    upper(payment_type) IN ('CASH', 'DEBIT', 'PAYMENT', 'TRANSFER') AS payment_type
FROM finite_raw
JOIN parse_shipment_dates USING (row_id)
