-- Each shipment's weather from the cache or from up to three attempts, and its member's weather.
-- uses: located_shipments, weather_retry_lookup
WITH answers AS (
    SELECT
        latitude,
        longitude,
        'cache' AS source,
        0 AS attempts,
        if(isfinite(temp), temp, NULL) AS temp,
        if(isfinite(humidity), humidity, NULL) AS humidity,
        weather
    FROM weather_cache
    UNION ALL
    SELECT
        latitude, longitude, if(succeeded, 'fetched', 'failed'), attempts, temp, humidity, weather
    FROM weather_retry_lookup
    ANTI JOIN weather_cache USING (latitude, longitude)
),
answered AS (
    SELECT *, min(row_id) OVER (PARTITION BY weather_join_key) AS first_row_id
    FROM located_shipments
    LEFT JOIN answers USING (latitude, longitude)
)
SELECT
    own.row_id,
    dense_rank() OVER (ORDER BY member.row_id) AS weather_key,
    own.latitude,
    own.longitude,
    coalesce(own.source, 'no_coordinate') AS source,
    coalesce(own.attempts, 0) AS attempts,
    own.temp,
    own.humidity,
    own.weather,
    member.temp AS member_temp,
    member.humidity AS member_humidity,
    member.weather AS member_weather
FROM answered AS own
JOIN answered AS member ON member.row_id = own.first_row_id
