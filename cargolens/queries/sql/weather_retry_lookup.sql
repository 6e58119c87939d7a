-- uses: distinct_coordinates, weather_attempts
SELECT
    latitude,
    longitude,
    coalesce(attempt, 3)::INT AS attempts,
    attempt IS NOT NULL AS succeeded,
    response_id,
    temp,
    humidity,
    weather
FROM distinct_coordinates
LEFT JOIN (
    SELECT * FROM weather_attempts
    WHERE ok AND attempt <= 3
    QUALIFY attempt = min(attempt) OVER (PARTITION BY latitude, longitude)
) USING (latitude, longitude)
