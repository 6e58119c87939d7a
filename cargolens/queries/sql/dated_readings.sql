-- The good responses with their time and UTC day.
-- uses: parse_weather_responses
SELECT
    parsed.*,
    requested_at,
    make_timestamp(epoch_us(requested_at))::DATE AS day
FROM parse_weather_responses AS parsed
JOIN weather_responses USING (response_id)
WHERE ok
