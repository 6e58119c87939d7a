-- uses: described_facts
SELECT
    market_key,
    market,
    count(*) AS shipments,
    count(DISTINCT customer_id) AS customers,
    sum(sales) AS total_sales
FROM described_facts
GROUP BY ALL
