-- uses: reporting_table
SELECT
    coalesce(list_sort(list_distinct(list(market))), []) AS markets,
    coalesce(list_sort(list_distinct(list(shipping_mode))), []) AS shipping_modes,
    min(order_date) AS min_date,
    max(order_date) AS max_date
FROM reporting_table
