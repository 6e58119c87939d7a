-- uses: located_shipments, weather_attempts
SELECT located_shipments.*, temp, humidity, weather
FROM located_shipments
LEFT JOIN (SELECT * FROM weather_attempts WHERE attempt = 1) USING (latitude, longitude)
