-- The size of every table that a refresh stores.
-- uses: finite_raw, star_sizes, class_balance
SELECT 'raw' AS table_name, count(*) AS row_count, coalesce(sum(sales), 0) AS total_sales
FROM finite_raw
UNION ALL
SELECT 'cleaned', count(*), coalesce(sum(sales), 0) FROM clean_shipments
UNION ALL
SELECT 'enriched', count(*), coalesce(sum(sales), 0) FROM enrich_shipments
UNION ALL
SELECT 'fact_shipments', count(*), coalesce(sum(sales), 0) FROM load_warehouse
UNION ALL
SELECT table_name, row_count, NULL FROM star_sizes WHERE table_name <> 'fact_shipments'
UNION ALL
SELECT
    'ml_dataset',
    CASE
        WHEN count(*) = 2 AND min(row_count) >= 2 THEN 2 * max(row_count)
        ELSE sum(row_count)
    END::BIGINT,
    NULL
FROM class_balance
