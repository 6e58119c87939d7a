-- uses: clean_shipments
SELECT row_number() OVER (ORDER BY row_id) AS market_key, market, order_region
FROM (SELECT DISTINCT ON (market) * FROM clean_shipments ORDER BY row_id)
