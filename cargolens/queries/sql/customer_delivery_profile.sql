-- uses: clean_shipments
SELECT
    customer_id,
    count(*) AS shipments,
    count(DISTINCT order_id) AS orders,
    sum(sales) AS total_sales,
    min(shipping_date_parsed) AS first_shipped,
    max(shipping_date_parsed) AS last_shipped,
    avg((delivery_status_binary = 1)::INT) AS delay_rate,
    median(delivery_time::DOUBLE) AS median_delivery_time
FROM clean_shipments
WHERE customer_id IS NOT NULL
GROUP BY customer_id
