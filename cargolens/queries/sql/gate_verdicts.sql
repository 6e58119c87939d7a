-- The verdicts of the three gates on one run.
-- uses: completeness_gate, validity_gate, consistency_gate
SELECT *, bool_and(passed) OVER () AS run_passed
FROM (
    SELECT 'completeness', column_name, row_count, filled, share, passed FROM completeness_gate
    UNION ALL
    SELECT 'validity', rule_name, checked, valid, share, passed FROM validity_gate
    UNION ALL
    SELECT 'consistency', dimension, fact_rows, resolved, share, passed FROM consistency_gate
) AS verdicts(gate, item, checked, good, share, passed)
