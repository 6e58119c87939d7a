-- uses: ml_features
WITH encoded AS (
    SELECT
        row_id,
        list_position(
            ['customer_segment', 'department_name', 'shipping_mode', 'market', 'order_region'], name
        ) AS position,
        name || '_' || value AS indicator
    FROM ml_features
    UNPIVOT (
        value FOR name IN (customer_segment, department_name, shipping_mode, market, order_region)
    )
    QUALIFY value > min(value) OVER (PARTITION BY name)
)
SELECT
    row_id,
    coalesce(list(indicator ORDER BY position) FILTER (indicator IS NOT NULL), []) AS indicators,
    (SELECT count(DISTINCT indicator) FROM encoded)::INT AS indicator_count
FROM ml_features
LEFT JOIN encoded USING (row_id)
GROUP BY row_id
