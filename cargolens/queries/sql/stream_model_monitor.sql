-- uses: logged_outcomes
SELECT model_version, day, predictions, coalesce(usable, 0) AS usable, measures.* EXCLUDE (
    model_version, day, usable
)
FROM (SELECT model_version, day, count(*) AS predictions FROM logged_outcomes GROUP BY ALL)
LEFT JOIN (
    SELECT
        model_version,
        day,
        count(*) AS usable,
        avg((actual = predicted)::INT) AS accuracy,
        coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1,
        sqrt(avg(pow(score - actual, 2))) AS rmse,
        avg(score) AS mean_score,
        avg(actual) AS delay_rate
    FROM logged_outcomes
    WHERE is_usable
    GROUP BY ALL
) AS measures USING (model_version, day)
