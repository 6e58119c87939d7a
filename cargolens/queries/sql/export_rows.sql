-- The accepted export lines as typed rows.
-- uses: export_fields
SELECT
    row_number() OVER (ORDER BY file_name, line_id) AS row_id,
    file_name,
    texts[1] AS payment_type,
    numbers[2] AS profit_per_order,
    numbers[3] AS sales_per_customer,
    numbers[4] AS category_id,
    texts[5] AS category_name,
    texts[6] AS customer_city,
    texts[7] AS customer_country,
    numbers[8] AS customer_id,
    texts[9] AS customer_segment,
    texts[10] AS customer_state,
    numbers[11] AS customer_zipcode,
    numbers[12] AS department_id,
    texts[13] AS department_name,
    numbers[14] AS latitude,
    numbers[15] AS longitude,
    texts[16] AS market,
    texts[17] AS order_city,
    texts[18] AS order_country,
    numbers[19] AS order_customer_id,
    texts[20] AS order_date,
    numbers[21] AS order_id,
    numbers[22] AS order_item_cardprod_id,
    numbers[23] AS order_item_discount,
    numbers[24] AS order_item_discount_rate,
    numbers[25] AS order_item_id,
    numbers[26] AS order_item_product_price,
    numbers[27] AS order_item_profit_ratio,
    numbers[28] AS order_item_quantity,
    numbers[29] AS sales,
    numbers[30] AS order_item_total_amount,
    numbers[31] AS order_profit_per_order,
    texts[32] AS order_region,
    texts[33] AS order_state,
    texts[34] AS order_status,
    numbers[35] AS product_card_id,
    numbers[36] AS product_category_id,
    texts[37] AS product_name,
    numbers[38] AS product_price,
    texts[39] AS shipping_date,
    texts[40] AS shipping_mode,
    numbers[41] AS label
FROM (
    SELECT
        file_name,
        line_id,
        list(value ORDER BY position) AS texts,
        list(CASE WHEN isfinite(number) THEN number END ORDER BY position) AS numbers
    FROM (SELECT *, TRY_CAST(value AS DOUBLE) AS number FROM export_fields)
    GROUP BY file_name, line_id
    HAVING NOT bool_or(is_number AND kind = 'text')
)
