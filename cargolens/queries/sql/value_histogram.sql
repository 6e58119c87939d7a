-- uses: measure_values
WITH ranges AS (
    SELECT
        measure,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM measure_values
    WHERE measure IN ('sales', 'profit_per_order')
    GROUP BY measure
),
bins AS (
    SELECT
        measure,
        bin::INT AS bin,
        lo + bin * ((hi - lo) / 20) AS left_edge,
        if(bin = 19, hi, lo + (bin + 1) * ((hi - lo) / 20)) AS right_edge
    FROM (SELECT *, unnest(range(20)) AS bin FROM ranges)
)
SELECT
    *,
    (
        SELECT count(*) FROM measure_values
        WHERE measure = bins.measure AND value >= left_edge AND (value < right_edge OR bin = 19)
    ) AS frequency
FROM bins
