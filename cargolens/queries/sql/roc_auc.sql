-- The rank-sum form of the area, with tied scores sharing their mean rank.
-- uses: logged_outcomes
SELECT
    model_version,
    count(*) FILTER (actual = 1) AS positives,
    count(*) FILTER (actual = 0) AS negatives,
    (sum(mean_rank * actual) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM logged_outcomes
    WHERE is_usable
    WINDOW by_score AS (PARTITION BY model_version ORDER BY score)
)
GROUP BY model_version
