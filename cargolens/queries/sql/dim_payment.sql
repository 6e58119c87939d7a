-- uses: clean_shipments
SELECT row_number() OVER (ORDER BY min(row_id)) AS payment_key, payment_type
FROM clean_shipments
GROUP BY payment_type
