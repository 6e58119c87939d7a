-- uses: rule_verdicts
SELECT
    rule_name,
    counts[1] AS checked,
    counts[2] AS valid,
    valid / nullif(checked, 0) AS share,
    coalesce(share >= 0.98, false) AS passed
FROM (
    SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), false))]
    FROM (SELECT * EXCLUDE (row_id) FROM rule_verdicts)
)
UNPIVOT (counts FOR rule_name IN (COLUMNS(*)))
