-- uses: ingest_raw_csv
-- reruns: rule_verdicts with raw_shipments = ingest_raw_csv
WITH accepted_rows AS (
    SELECT
        file_name,
        order_id IS NOT NULL AND customer_id IS NOT NULL AND product_card_id IS NOT NULL
            AND order_date IS NOT NULL AND shipping_date IS NOT NULL AND sales IS NOT NULL
            AND order_item_product_price IS NOT NULL AND profit_per_order IS NOT NULL
            AS is_complete,
        margin AND order_date_format AND shipping_date_format AND date_order
            AND rules.payment_type AS is_valid
    FROM export_rows
    JOIN rule_verdicts_rerun AS rules USING (row_id)
)
SELECT
    file_name,
    count(is_complete) AS accepted,
    coalesce(any_value(data_lines), 0) - accepted AS rejected,
    count(*) FILTER (is_complete) AS complete,
    count(*) FILTER (is_complete AND is_valid) AS valid,
    complete / nullif(accepted, 0) AS completeness,
    valid / nullif(complete, 0) AS validity,
    coalesce(completeness >= 0.95, false) AS completeness_passed,
    coalesce(validity >= 0.98, false) AS validity_passed
FROM (SELECT DISTINCT file_name FROM export_lines)
LEFT JOIN (SELECT file_name, count(*) AS data_lines FROM export_data_lines GROUP BY ALL)
    USING (file_name)
LEFT JOIN accepted_rows USING (file_name)
GROUP BY file_name
