-- uses: logged_outcomes
WITH usable AS (
    SELECT * FROM logged_outcomes WHERE is_usable
)
SELECT model_version, actual, predicted, count(prediction_id) AS row_count
FROM (
    SELECT model_version, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT DISTINCT model_version FROM usable)
)
LEFT JOIN usable USING (model_version, actual, predicted)
GROUP BY ALL
