-- uses: assessed_rows
SELECT row_id, reason, CASE WHEN reason = 'duplicate' THEN first_row_id END AS first_row_id
FROM assessed_rows
WHERE reason IS NOT NULL
