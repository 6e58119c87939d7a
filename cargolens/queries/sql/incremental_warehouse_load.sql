-- Keys follow first appearance, so an increment ends as a full load under the old bounds would.
-- uses: append_export_to_staging, profit_fences
-- reruns: load_warehouse with raw_shipments = append_export_to_staging, profit_bounds = profit_fences
SELECT * FROM load_warehouse_rerun
