-- uses: logged_outcomes
SELECT
    model_version,
    count(*) AS row_count,
    avg((actual = predicted)::INT) AS accuracy,
    coalesce(sum(actual * predicted) / nullif(sum(predicted), 0), 0) AS "precision",
    coalesce(sum(actual * predicted) / nullif(sum(actual), 0), 0) AS recall,
    coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1,
    sqrt(avg(pow(score - actual, 2))) AS rmse
FROM logged_outcomes
WHERE is_usable
GROUP BY model_version
