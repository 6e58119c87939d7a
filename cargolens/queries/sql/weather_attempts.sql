-- The parsed responses, numbered per coordinate pair in the order in which they are given out.
-- uses: parse_weather_responses
SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY response_id) AS attempt
FROM parse_weather_responses
