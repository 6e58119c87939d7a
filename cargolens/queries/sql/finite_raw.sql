-- The raw table with NaN and the infinities as null.
SELECT * REPLACE (
    if(isfinite(profit_per_order), profit_per_order, NULL) AS profit_per_order,
    if(isfinite(sales_per_customer), sales_per_customer, NULL) AS sales_per_customer,
    if(isfinite(category_id), category_id, NULL) AS category_id,
    if(isfinite(customer_id), customer_id, NULL) AS customer_id,
    if(isfinite(customer_zipcode), customer_zipcode, NULL) AS customer_zipcode,
    if(isfinite(department_id), department_id, NULL) AS department_id,
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(order_customer_id), order_customer_id, NULL) AS order_customer_id,
    if(isfinite(order_id), order_id, NULL) AS order_id,
    if(isfinite(order_item_cardprod_id), order_item_cardprod_id, NULL) AS order_item_cardprod_id,
    if(isfinite(order_item_discount), order_item_discount, NULL) AS order_item_discount,
    if(isfinite(order_item_discount_rate), order_item_discount_rate, NULL)
        AS order_item_discount_rate,
    if(isfinite(order_item_id), order_item_id, NULL) AS order_item_id,
    if(isfinite(order_item_product_price), order_item_product_price, NULL)
        AS order_item_product_price,
    if(isfinite(order_item_profit_ratio), order_item_profit_ratio, NULL) AS order_item_profit_ratio,
    if(isfinite(order_item_quantity), order_item_quantity, NULL) AS order_item_quantity,
    if(isfinite(sales), sales, NULL) AS sales,
    if(isfinite(order_item_total_amount), order_item_total_amount, NULL) AS order_item_total_amount,
    if(isfinite(order_profit_per_order), order_profit_per_order, NULL) AS order_profit_per_order,
    if(isfinite(product_card_id), product_card_id, NULL) AS product_card_id,
    if(isfinite(product_category_id), product_category_id, NULL) AS product_category_id,
    if(isfinite(product_price), product_price, NULL) AS product_price,
    if(isfinite(label), label, NULL) AS label
)
FROM raw_shipments
