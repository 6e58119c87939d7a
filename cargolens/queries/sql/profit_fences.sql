-- uses: profit_bounds
SELECT
    (SELECT count(*) FROM profit_population) AS value_count,
    *,
    (SELECT count(*) FROM profit_population WHERE profit < lower_bound) AS below,
    (SELECT count(*) FROM profit_population WHERE profit > upper_bound) AS above,
    (
        SELECT count(*) FROM profit_population
        WHERE profit BETWEEN lower_bound AND upper_bound AND profit >= sales
    ) AS bad_margin,
    (
        SELECT count(*) FROM profit_population
        WHERE profit BETWEEN lower_bound AND upper_bound AND profit < sales
    ) AS kept
FROM profit_bounds
