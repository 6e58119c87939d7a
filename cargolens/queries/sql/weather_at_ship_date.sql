-- uses: located_shipments, dated_readings
SELECT
    row_id,
    shipping_date_parsed,
    response_id,
    temp,
    humidity,
    weather,
    (shipping_date_parsed - day)::INT AS age_days
FROM located_shipments AS shipment
LEFT JOIN dated_readings AS reading
    ON reading.latitude = shipment.latitude
    AND reading.longitude = shipment.longitude
    AND day <= shipping_date_parsed
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY requested_at DESC, response_id DESC) = 1
