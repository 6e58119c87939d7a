-- uses: located_shipments, weather_attempts
SELECT
    market,
    outcome,
    count(*) AS shipments,
    count(DISTINCT (latitude, longitude)) FILTER (outcome <> 'no_coordinate') AS coordinates,
    count(*) / sum(count(*)) OVER (PARTITION BY market) AS share
FROM (
    SELECT
        *,
        CASE
            WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinate'
            WHEN ok IS NULL THEN 'no_response'
            WHEN NOT ok THEN 'failed'
            WHEN temp IS NULL OR humidity IS NULL OR weather IS NULL THEN 'partial'
            ELSE 'complete'
        END AS outcome
    FROM located_shipments
    LEFT JOIN (SELECT * FROM weather_attempts WHERE attempt = 1) USING (latitude, longitude)
)
GROUP BY market, outcome
