-- uses: enrich_shipments
SELECT row_number() OVER (ORDER BY row_id) AS weather_key, weather_join_key, temp, humidity, weather
FROM (SELECT DISTINCT ON (weather_join_key) * FROM enrich_shipments ORDER BY row_id)
