-- uses: feature_matrix
SELECT
    is_delayed,
    count(*) AS row_count,
    100 * row_count / (SELECT count(*) FROM feature_matrix) AS percent,
    (SELECT count(*) FROM feature_matrix WHERE is_delayed = 0) / row_count AS weight
FROM feature_matrix
GROUP BY is_delayed
