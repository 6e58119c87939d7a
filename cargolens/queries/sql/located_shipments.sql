-- Cleaned rows with coordinates rounded to six decimals.
-- uses: clean_shipments
SELECT * REPLACE (
    round_even(latitude * 1e6, 0) / 1e6 AS latitude,
    round_even(longitude * 1e6, 0) / 1e6 AS longitude
)
FROM clean_shipments
