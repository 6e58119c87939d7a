-- uses: assessed_rows
SELECT
    count(*) AS rows_in,
    count(*) FILTER (reason = 'duplicate') AS duplicates,
    count(*) FILTER (reason = 'missing_required') AS missing_required,
    count(*) FILTER (reason IN ('missing_profit', 'profit_outlier', 'bad_margin')) AS profit_drops,
    count(order_date_parsed) FILTER (dated) AS order_dates_parsed,
    count(shipping_date_parsed) FILTER (dated) AS shipping_dates_parsed,
    count(*) FILTER (reason = 'shipped_before_order') AS negative_durations,
    count(*) FILTER (dated AND NOT dates_valid) AS invalid_dates,
    count(DISTINCT payment_type) FILTER (dated) AS payment_types_before,
    count(DISTINCT upper(payment_type)) FILTER (
        dated AND upper(payment_type) IN ('CASH', 'DEBIT', 'PAYMENT', 'TRANSFER')
    ) AS payment_types_after,
    count(*) FILTER (reason IS NULL) AS rows_out
FROM (
    SELECT *, reason IS NULL OR reason IN ('unparsed_date', 'shipped_before_order') AS dated
    FROM assessed_rows
)
