"""Change detection and late-arriving outcomes for merging an export into stored order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, struct, when

from cargolens.operators import cleaning
from cargolens.operators.lookups import Lookup, join_lookups, join_on, without_keys
from cargolens.operators.ordering import first_per_key
from cargolens.schemas import ORDER_LINE_KEY, SOURCE_COLUMNS
from cargolens.sources.scratch import materialize


def get_latest_order_lines(export: DataFrame) -> DataFrame:
    """Materialize and return the last row of each order line in the export."""
    return materialize(_deduplicate_keep_last(export).select(*SOURCE_COLUMNS))


def detect_order_line_changes(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Diff `get_latest_order_lines` output against `current`, with the change type in `outcome`."""
    new_values = struct(
        *[name for name in SOURCE_COLUMNS if name not in ORDER_LINE_KEY]
    )
    snapshot = current.select(*ORDER_LINE_KEY, new_values.alias("before"))
    stored_values = col("before")
    change_type = when(stored_values.isNull(), "inserted").when(
        stored_values != new_values, "updated"
    )
    return (
        join_on(latest, snapshot, ORDER_LINE_KEY, "left")
        .select(*SOURCE_COLUMNS, change_type.alias("outcome"))
        .filter(col("outcome").isNotNull())
    )


def find_late_outcomes(cleaned: DataFrame, export: DataFrame) -> DataFrame:
    """Return the `late_label` that an export provides for cleaned rows with an unknown outcome."""
    labelled_rows = _deduplicate_keep_last(export.filter(col("label").isin(-1, 0, 1)))
    labels = labelled_rows.select(*ORDER_LINE_KEY, col("label").alias("late_label"))
    unlabelled_rows = cleaned.filter(col("delivery_status_binary").isNull())
    return join_on(unlabelled_rows, labels, ORDER_LINE_KEY, "inner").select(
        "row_id", "late_label"
    )


def apply_late_outcomes(cleaned: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Backfill labels and delivery status from `find_late_outcomes`, leaving the rest unchanged."""
    late_label = col("late_label")
    updates = {
        "label": coalesce(late_label, col("label")),
        "delivery_status_binary": coalesce(
            late_label.cast("int"), col("delivery_status_binary")
        ),
    }
    return (
        join_lookups(cleaned, Lookup(outcomes, ["row_id"]))
        .withColumns(updates)
        .drop("late_label")
    )


def clean_new_order_lines(
    raw: DataFrame, is_new: Column, fences: cleaning.ProfitBounds
) -> DataFrame:
    """Clean the new rows of `raw`, excluding order lines that also appear in its existing rows."""
    candidates = materialize(cleaning.clean_shipments(raw.filter(is_new), fences))
    existing_keys = cleaning.normalize_ids(
        raw.filter(~is_new).select(*ORDER_LINE_KEY)
    ).distinct()
    duplicate_keys = join_on(
        existing_keys, candidates.select(*ORDER_LINE_KEY), ORDER_LINE_KEY, "left_semi"
    )
    return without_keys(candidates, duplicate_keys, ORDER_LINE_KEY)


def _deduplicate_keep_last(export: DataFrame) -> DataFrame:
    return first_per_key(
        cleaning.normalize_ids(export), ORDER_LINE_KEY, [desc("row_id")]
    )
