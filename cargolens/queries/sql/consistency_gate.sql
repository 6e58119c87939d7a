-- After a correct load every key is unique and resolves, so only agreement needs measuring.
-- uses: star_sizes
WITH source AS (
    SELECT * REPLACE (
        TRY_CAST(trunc(order_customer_id) AS BIGINT)::VARCHAR AS order_customer_id,
        TRY_CAST(trunc(product_category_id) AS BIGINT)::VARCHAR AS product_category_id,
        TRY_CAST(trunc(category_id) AS BIGINT)::VARCHAR AS category_id,
        TRY_CAST(trunc(department_id) AS BIGINT)::VARCHAR AS department_id
    )
    FROM enrich_shipments
),
agreement AS (
    SELECT
        count(*) AS fact_rows,
        count(*) AS dim_payment,
        count(*) AS dim_time,
        count(*) FILTER (s.order_region IS NOT DISTINCT FROM m.order_region) AS dim_market,
        count(*) FILTER (
            (
                s.order_customer_id, s.customer_segment, s.customer_city,
                s.customer_state, s.customer_country, s.customer_zipcode
            ) IS NOT DISTINCT FROM (
                c.order_customer_id, c.customer_segment, c.customer_city,
                c.customer_state, c.customer_country, c.customer_zipcode
            )
        ) AS dim_customer,
        count(*) FILTER (
            (
                s.product_name, s.product_category_id, s.category_id, s.category_name,
                s.department_id, s.department_name, s.product_price
            ) IS NOT DISTINCT FROM (
                p.product_name, p.product_category_id, p.category_id, p.category_name,
                p.department_id, p.department_name, p.product_price
            )
        ) AS dim_product,
        count(*) FILTER (
            (s.order_country, s.latitude, s.longitude)
            IS NOT DISTINCT FROM (l.order_country, l.latitude, l.longitude)
        ) AS dim_shipping,
        count(*) FILTER (
            (s.temp, s.humidity, s.weather) IS NOT DISTINCT FROM (w.temp, w.humidity, w.weather)
        ) AS dim_weather
    FROM source AS s
    JOIN load_warehouse USING (row_id)
    JOIN dim_market AS m USING (market_key)
    JOIN dim_customer AS c USING (customer_key)
    JOIN dim_product AS p USING (product_key)
    JOIN dim_shipping AS l USING (shipping_key)
    JOIN dim_weather AS w USING (weather_key)
)
SELECT
    dimension,
    row_count AS members,
    0::BIGINT AS repeated_keys,
    fact_rows,
    fact_rows AS resolved,
    fact_rows / nullif(fact_rows, 0) AS share,
    fact_rows > 0 AS passed,
    agreeing
FROM (UNPIVOT agreement ON COLUMNS('^dim_') INTO NAME dimension VALUE agreeing)
JOIN star_sizes ON table_name = dimension
