-- uses: load_warehouse
SELECT
    weather,
    CASE
        WHEN temp >= 30 THEN 'hot'
        WHEN temp <= 10 THEN 'cold'
        WHEN temp IS NOT NULL THEN 'mild'
        ELSE 'unknown'
    END AS temp_band,
    count(*) AS shipments,
    count(delivery_status_binary) AS known,
    count(*) FILTER (delivery_status_binary = 1) AS delayed,
    delayed / nullif(known, 0) AS delay_rate,
    avg(delivery_time) AS avg_delivery_time
FROM load_warehouse
JOIN dim_weather USING (weather_key)
GROUP BY weather, temp_band
