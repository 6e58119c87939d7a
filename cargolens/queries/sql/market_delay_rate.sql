-- uses: clean_shipments
SELECT
    market,
    count(delivery_status_binary) AS known,
    count(*) FILTER (delivery_status_binary = 1) AS delayed,
    delayed / nullif(known, 0) AS market_delayed_rate
FROM clean_shipments
GROUP BY market
