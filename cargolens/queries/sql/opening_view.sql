-- The rows that the dashboard shows before any filter is changed.
-- uses: reporting_table
SELECT *, strftime(order_date, '%Y-%m') AS month
FROM reporting_table
WHERE market IS NOT NULL AND shipping_mode IS NOT NULL
