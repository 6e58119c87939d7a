-- uses: ingest_raw_csv, audited_rows
-- reruns: audited_rows with raw_shipments = ingest_raw_csv
SELECT
    table_name,
    earlier.key AS old_key,
    later.key AS new_key,
    CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    if(change = 'changed', list_sort([
        name FOR name IN json_keys(earlier.content)
        IF name != earlier.key_column
        AND json_extract_string(earlier.content, name)
            IS DISTINCT FROM json_extract_string(later.content, name)
    ]), []) AS changed_columns
FROM audited_rows AS earlier
FULL JOIN audited_rows_rerun AS later USING (table_name, natural_key)
WHERE change != 'changed' OR len(changed_columns) > 0
