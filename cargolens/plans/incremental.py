"""Load new exports incrementally, without a full reload."""

import logging
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cargolens.errors import ConflictError
from cargolens.operators import cleaning, merging, weather
from cargolens.operators.dimensions import DIMENSIONS, TIME, build_observed_date_rows
from cargolens.operators.lookups import estimate_size_in_bytes, without_keys
from cargolens.operators.ordering import get_max_row_id, deduplicate_wide_rows
from cargolens.operators.star import FACT_TABLE, StarSchema
from cargolens.plans import staging, warehouse
from cargolens.plans.staging import LookupPolicy
from cargolens.plans.workspace import Workspace
from cargolens.schemas import COORDINATES, ORDER_LINE_KEY, SOURCE_COLUMNS
from cargolens.sources.backups import publish_with_backup
from cargolens.sources.keyed_tables import KeyedTable
from cargolens.sources.weather_service import WeatherService

log = logging.getLogger(__name__)


def load_exports_incrementally(
    workspace: Workspace,
    export_dir: str,
    service: WeatherService,
    policy: LookupPolicy = LookupPolicy(),
) -> StarSchema:
    """Load new exports from `export_dir` into all layers. Existing rows and keys never change.

    Each layer processes the upstream rows above its own `row_id` high-water mark. The load is
    therefore idempotent: a rerun resumes an interrupted load and is a no-op after a completed one.
    """
    layers = (workspace.raw, workspace.cleaned, workspace.enriched, workspace.warehouse)
    for upstream, downstream in pairwise(layer.current() for layer in layers):
        if not downstream.follows(upstream):
            raise ConflictError(
                f"{downstream.dataset.path} is out of date; finish the full refresh"
            )
    raw_df = staging.append_exports(workspace, export_dir)
    enriched_df = _append_enriched(
        workspace, _append_cleaned(workspace, raw_df), service, policy
    )
    return _append_star(workspace, enriched_df)


def get_order_lines_table(workspace: Workspace) -> KeyedTable:
    """Return the table holding the latest version of each order line."""
    return KeyedTable(workspace.dataset("staging/order_lines"), ORDER_LINE_KEY)


def initialize_order_lines(workspace: Workspace, raw_df: DataFrame) -> None:
    """Initialize the order lines table with the first row of each order line."""
    deduplicated_df = deduplicate_wide_rows(
        cleaning.normalize_ids(raw_df), ORDER_LINE_KEY
    )
    initial_df = deduplicated_df.select(
        *SOURCE_COLUMNS, lit("unchanged").alias("outcome")
    )
    get_order_lines_table(workspace).replace(initial_df, estimate_size_in_bytes(raw_df))


def merge_order_lines(workspace: Workspace, export_df: DataFrame) -> DataFrame:
    """Upsert an export's new and corrected order lines, and return the full table.

    `outcome` records whether the last merge to affect a line 'inserted' or 'updated' it.
    """
    table = get_order_lines_table(workspace)
    latest_df = merging.get_latest_order_lines(export_df)
    table.upsert(
        merging.detect_order_line_changes(table.matching(latest_df), latest_df)
    )
    return table.read()


def backfill_outcomes(workspace: Workspace, export_df: DataFrame) -> DataFrame:
    """Backfill unknown outcomes in the cleaned layer with late-arriving values from an export.

    Only the partition of rows with unknown outcomes is read and rewritten. Returns the `row_id`
    and `late_label` of the rows backfilled by this call.
    """
    draft = workspace.cleaned.revise()
    pending_df = draft.read("cleaned", partitions="is_open = 1")
    outcomes_df = draft.write(
        "late_outcomes", merging.find_late_outcomes(pending_df, export_df)
    )
    if outcomes_df.isEmpty():
        log.info("the export has no outcome that was still unknown")
    else:
        draft.append(
            "cleaned",
            merging.apply_late_outcomes(pending_df, outcomes_df),
            replacing=[1],
        )
        draft.publish()
    return outcomes_df


def _above_high_water_mark(existing_df: DataFrame) -> Column:
    max_row_id = get_max_row_id(existing_df)
    return lit(True) if max_row_id is None else col("row_id") > max_row_id


def _append_cleaned(workspace: Workspace, raw_df: DataFrame) -> DataFrame:
    """Clean new rows and append them to the cleaned layer.

    Reuses the profit bounds from the last full load, so earlier outlier decisions stay valid.
    """
    draft = workspace.cleaned.revise()
    cleaned_df = draft.read("cleaned")
    profit_bounds = cleaning.ProfitBounds(**draft.notes["fences"])
    is_new = _above_high_water_mark(cleaned_df)
    updated_df = draft.append(
        "cleaned", merging.clean_new_order_lines(raw_df, is_new, profit_bounds)
    )
    if updated_df.filter(is_new).isEmpty():
        return cleaned_df
    draft.publish()
    return updated_df


def _append_enriched(
    workspace: Workspace,
    cleaned_df: DataFrame,
    service: WeatherService,
    policy: LookupPolicy,
) -> DataFrame:
    draft = workspace.enriched.revise()
    new_rows_df = cleaned_df.filter(_above_high_water_mark(draft.read("enriched")))
    if not new_rows_df.isEmpty():
        coordinates_df = weather.get_distinct_coordinates(new_rows_df)
        new_coordinates_df = without_keys(
            coordinates_df, draft.read("weather_answers"), COORDINATES
        )
        new_weather_df = staging.look_up_weather(
            workspace, new_coordinates_df, service, policy
        )
        weather_df = draft.append("weather_answers", new_weather_df)
        draft.append("enriched", weather.add_weather(new_rows_df, weather_df))
        publish_with_backup(draft, workspace.backup("enriched"))
    return draft.read("enriched")


def _append_star(workspace: Workspace, enriched_df: DataFrame) -> StarSchema:
    draft = workspace.warehouse.revise()
    new_rows_df = enriched_df.filter(_above_high_water_mark(draft.read(FACT_TABLE)))
    if new_rows_df.isEmpty():
        return warehouse.read_star(workspace.warehouse)
    dimension_builders = {
        d.name: partial(d.additions, draft.read(d.name), new_rows_df)
        for d in DIMENSIONS
    }
    dimension_builders[TIME] = partial(
        without_keys,
        build_observed_date_rows(new_rows_df),
        draft.read(TIME),
        ["date_key"],
    )
    return warehouse.append_to_star(workspace, draft, dimension_builders, new_rows_df)
