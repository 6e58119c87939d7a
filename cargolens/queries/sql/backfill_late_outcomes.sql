-- uses: clean_shipments, keyed_export
SELECT
    target.row_id,
    coalesce(late.label, target.label) AS label,
    coalesce(late.label::INT, delivery_status_binary) AS delivery_status_binary,
    late.label IS NOT NULL AS backfilled
FROM clean_shipments AS target
LEFT JOIN (
    SELECT order_id, customer_id, product_card_id, arg_max(label, row_id) AS label
    FROM keyed_export
    WHERE label IN (-1, 0, 1)
    GROUP BY ALL
) AS late
    ON delivery_status_binary IS NULL
    AND late.order_id IS NOT DISTINCT FROM target.order_id
    AND late.customer_id IS NOT DISTINCT FROM target.customer_id
    AND late.product_card_id IS NOT DISTINCT FROM target.product_card_id
