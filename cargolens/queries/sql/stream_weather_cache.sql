-- uses: dated_readings
WITH newest AS (
    SELECT latitude, longitude, response_id, temp, humidity, weather
    FROM dated_readings
    WHERE temp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY latitude, longitude ORDER BY requested_at DESC, response_id DESC
    )
)
SELECT * FROM newest
UNION ALL BY NAME
SELECT * FROM weather_cache ANTI JOIN newest USING (latitude, longitude)
