-- uses: distinct_coordinates, weather_attempts
SELECT *, 'cache' AS source FROM weather_cache
UNION ALL
SELECT latitude, longitude, temp, humidity, weather, 'fetched'
FROM distinct_coordinates
ANTI JOIN weather_cache USING (latitude, longitude)
LEFT JOIN (SELECT * FROM weather_attempts WHERE attempt = 1) USING (latitude, longitude)
