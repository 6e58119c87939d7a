-- uses: clean_shipments
SELECT
    strftime(day, '%Y%m%d')::INT AS date_key,
    day AS order_date,
    year(day)::INT AS year,
    month(day)::INT AS month,
    quarter(day)::INT AS quarter,
    weekofyear(day)::INT AS week,
    dayofmonth(day)::INT AS day
FROM (
    SELECT order_date_parsed AS day FROM clean_shipments
    UNION
    SELECT shipping_date_parsed FROM clean_shipments
    UNION
    SELECT current_date WHERE NOT EXISTS (SELECT 1 FROM clean_shipments)
)
