-- The number of rows and of null values in each table of the star.
-- uses: load_warehouse
SELECT table_name, row_count, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM (
    SELECT 'fact_shipments', count(*), [unpack(count(COLUMNS(*)))] FROM load_warehouse
    UNION ALL SELECT 'dim_market', count(*), [unpack(count(COLUMNS(*)))] FROM dim_market
    UNION ALL SELECT 'dim_payment', count(*), [unpack(count(COLUMNS(*)))] FROM dim_payment
    UNION ALL SELECT 'dim_time', count(*), [unpack(count(COLUMNS(*)))] FROM dim_time
    UNION ALL SELECT 'dim_customer', count(*), [unpack(count(COLUMNS(*)))] FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), [unpack(count(COLUMNS(*)))] FROM dim_product
    UNION ALL SELECT 'dim_shipping', count(*), [unpack(count(COLUMNS(*)))] FROM dim_shipping
    UNION ALL SELECT 'dim_weather', count(*), [unpack(count(COLUMNS(*)))] FROM dim_weather
) AS sizes (table_name, row_count, filled)
