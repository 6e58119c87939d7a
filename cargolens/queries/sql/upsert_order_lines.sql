-- uses: dedup_order_lines, keyed_export
WITH stored AS (
    SELECT * EXCLUDE (row_id, copies) FROM dedup_order_lines
),
differing AS (
    SELECT * EXCLUDE (row_id)
    FROM keyed_export
    QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id, customer_id, product_card_id)
    EXCEPT
    SELECT * FROM stored
)
SELECT
    * EXCLUDE (is_change),
    CASE
        WHEN NOT is_change THEN 'unchanged'
        WHEN count(*) OVER order_line = 2 THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (SELECT *, false AS is_change FROM stored UNION ALL SELECT *, true FROM differing)
WINDOW order_line AS (PARTITION BY order_id, customer_id, product_card_id)
QUALIFY is_change = max(is_change) OVER order_line
