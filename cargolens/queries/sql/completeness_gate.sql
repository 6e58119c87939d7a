-- uses: finite_raw
SELECT
    column_name,
    row_count,
    filled,
    filled / nullif(row_count, 0) AS share,
    coalesce(share >= 0.95, false) AS passed
FROM (
    UNPIVOT (
        SELECT
            count(*) AS row_count,
            count(order_id) AS order_id,
            count(customer_id) AS customer_id,
            count(product_card_id) AS product_card_id,
            count(nullif(order_date, '')) AS order_date,
            count(nullif(shipping_date, '')) AS shipping_date,
            count(sales) AS sales,
            count(order_item_product_price) AS order_item_product_price,
            count(profit_per_order) AS profit_per_order
        FROM finite_raw
    ) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)
