-- The profit quartiles and the outlier bounds.
-- uses: profit_population
SELECT q1, q3, q1 - 100 * (q3 - q1) AS lower_bound, q3 + 10 * (q3 - q1) AS upper_bound
FROM (
    SELECT quantile_cont(profit, 0.25::DOUBLE) AS q1, quantile_cont(profit, 0.75::DOUBLE) AS q3
    FROM profit_population
)
