-- uses: logged_outcomes
SELECT
    prediction_id,
    generate_subscripts(actions, 1)::INT AS position,
    unnest(actions) AS action
FROM (
    SELECT
        prediction_id,
        CASE
            WHEN predicted = 0 THEN ['keep_settings', 'monitor_metrics']
            ELSE if(isfinite(discount_percent) AND discount_percent > 20, ['reduce_discount'], [])
                || if(shipping_mode = 'Standard Class', ['faster_shipping'], [])
                || if(order_item_quantity > 50, ['split_order'], [])
                || ['expedite_processing', 'monitor_market']
        END AS actions
    FROM logged_outcomes
    WHERE score BETWEEN 0 AND 1
)
