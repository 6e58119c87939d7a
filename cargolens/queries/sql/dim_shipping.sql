-- uses: located_shipments
SELECT
    row_number() OVER (ORDER BY row_id) AS shipping_key,
    shipping_mode,
    order_city,
    order_state,
    order_country,
    latitude,
    longitude
FROM (
    SELECT DISTINCT ON (shipping_mode, order_city, order_state) *
    FROM located_shipments
    ORDER BY row_id
)
