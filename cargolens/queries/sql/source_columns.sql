-- The fields of an export, with whether each holds a number.
SELECT
    row_number() OVER ()::INT AS position,
    column_name,
    column_type = 'DOUBLE' AS is_number
FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM main.raw_shipments)
