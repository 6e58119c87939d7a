-- uses: clean_shipments
SELECT
    shipping_mode,
    year(shipping_date_parsed)::INT AS year,
    quarter(shipping_date_parsed)::INT AS quarter,
    count(*) AS shipments,
    count(*) FILTER (delivery_status_binary = 1) AS delayed,
    avg(delivery_time) AS avg_days,
    quantile_cont(delivery_time::DOUBLE, 0.5) AS p50_days,
    quantile_cont(delivery_time::DOUBLE, 0.9) AS p90_days,
    quantile_cont(delivery_time::DOUBLE, 0.99) AS p99_days,
    max(delivery_time) AS max_days
FROM clean_shipments
WHERE shipping_mode IS NOT NULL
GROUP BY ALL
