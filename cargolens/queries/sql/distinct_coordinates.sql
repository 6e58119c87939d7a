-- uses: located_shipments
SELECT
    latitude,
    longitude,
    count(*) AS shipments,
    min(row_id) AS first_row_id,
    (row_number() OVER (ORDER BY min(row_id)) - 1) // 50 + 1 AS batch
FROM located_shipments
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude
