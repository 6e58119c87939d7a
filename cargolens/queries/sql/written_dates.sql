-- The day that each date text of the raw table stands for.
SELECT
    written,
    CASE WHEN year(day) > 0 THEN day END AS day
FROM (
    SELECT
        written,
        coalesce(
            try_strptime(regexp_extract(written, '^ *(\d{4}-\d\d-\d\d)([ T+]|$)', 1), '%Y-%m-%d'),
            try_strptime(regexp_extract(written, '^ *(\d\d?/\d\d?/\d{4})([ T+]|$)', 1), '%m/%d/%Y')
        )::DATE AS day
    FROM (
        SELECT order_date AS written FROM raw_shipments
        UNION
        SELECT shipping_date FROM raw_shipments
    )
)
