-- uses: clean_shipments
SELECT
    row_number() OVER (ORDER BY row_id) AS customer_key,
    customer_id,
    TRY_CAST(trunc(order_customer_id) AS BIGINT)::VARCHAR AS order_customer_id,
    customer_segment,
    customer_city,
    customer_state,
    customer_country,
    customer_zipcode
FROM (SELECT DISTINCT ON (customer_id) * FROM clean_shipments ORDER BY row_id)
