-- uses: clean_shipments
SELECT
    row_number() OVER (ORDER BY row_id) AS product_key,
    product_card_id,
    product_name,
    TRY_CAST(trunc(product_category_id) AS BIGINT)::VARCHAR AS product_category_id,
    TRY_CAST(trunc(category_id) AS BIGINT)::VARCHAR AS category_id,
    category_name,
    TRY_CAST(trunc(department_id) AS BIGINT)::VARCHAR AS department_id,
    department_name,
    product_price
FROM (SELECT DISTINCT ON (product_card_id) * FROM clean_shipments ORDER BY row_id)
