"""Jobs that populate the three staging layers: raw, cleaned and enriched."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from cargolens.errors import MissingDataError
from cargolens.functions.numbers import nullify_non_finite
from cargolens.operators import cleaning, weather
from cargolens.operators.lookups import without_keys
from cargolens.operators.ordering import get_max_row_id
from cargolens.plans.workspace import Workspace
from cargolens.schemas import COORDINATES, WEATHER_COLUMNS, WEATHER_CACHE
from cargolens.session import (
    run_concurrently,
    create_small_dataframe,
    wide_row_settings,
)
from cargolens.sources import exports
from cargolens.sources.backups import publish_with_backup
from cargolens.sources.datasets import Draft
from cargolens.sources.scratch import materialize
from cargolens.sources.weather_service import WeatherService

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LookupPolicy:
    """Weather lookup settings: maximum attempts per coordinate, and caching across runs."""

    max_attempts: int = 1
    use_cache: bool = False


def ingest(workspace: Workspace, export_folder: str) -> DataFrame:
    """Overwrite the raw table with the exports in a folder and return it.

    Malformed lines are written to `rejected_lines`, and the file names to `loaded_files`.
    """
    files_df = exports.list_exports(workspace.spark, export_folder)
    if not files_df.inputFiles():
        raise MissingDataError(f"there is no export in {export_folder}")
    lines_df = exports.read_lines(workspace.spark, export_folder)
    return _append_raw_lines(
        workspace.raw.rebuild(), files_df, lines_df, first_row_id=1
    )


def append_exports(workspace: Workspace, export_folder: str) -> DataFrame:
    """Incrementally load the new exports in a folder and return the raw table.

    The rows and their file names are published atomically, so each export is loaded exactly once.
    """
    draft = workspace.raw.revise()
    files_df = exports.list_exports(workspace.spark, export_folder)
    if "loaded_files" in draft.folders:
        files_df = without_keys(files_df, draft.read("loaded_files"), ["file_name"])
    new_paths = [path for (path,) in files_df.select("path").collect()]
    if not new_paths:
        log.info("no new export in %s", export_folder)
        return draft.read("raw")
    max_row_id = get_max_row_id(draft.read("raw")) if "raw" in draft.folders else None
    lines_df = exports.read_lines(workspace.spark, export_folder, new_paths)
    return _append_raw_lines(
        draft, files_df, lines_df, first_row_id=(max_row_id or 0) + 1
    )


def import_raw(workspace: Workspace, raw: DataFrame) -> DataFrame:
    """Overwrite the raw table with rows that already have a `row_id`, e.g. from another system."""
    with wide_row_settings(raw.sparkSession):
        return workspace.raw.store("raw", nullify_non_finite(raw))


def clean(workspace: Workspace, raw: DataFrame) -> DataFrame:
    """Overwrite the cleaned table and return it. Raises `MissingDataError` on empty input.

    Rejected rows are counted per rule during the write. The counts are logged and stored
    in the release's `notes` along with the outlier bounds.
    """
    input_count = raw.count()
    if not input_count:
        raise MissingDataError("the raw table is empty")
    deduplicated_df = cleaning.get_first_records(raw)
    bounds = cleaning.compute_bounds_from_first_records(deduplicated_df)
    rejection_counts = Observation()
    validated_df = cleaning.validate_rows(deduplicated_df, bounds).observe(
        rejection_counts,
        (input_count - count("*")).alias("duplicate"),
        *[
            count_if(col("reason") == rule).alias(rule)
            for rule in cleaning.RULE_REASONS
        ],
    )
    draft = workspace.cleaned.rebuild()
    with wide_row_settings(raw.sparkSession):
        cleaned = draft.write(
            "cleaned",
            cleaning.survivors(cleaning.conform_to_cleaned_schema(validated_df)),
        )
    log.info("cleaning %d rows removed %s", input_count, rejection_counts.get)
    draft.publish(
        rows_in=input_count, removed=rejection_counts.get, fences=asdict(bounds)
    )
    return cleaned


def quarantine(workspace: Workspace, raw: DataFrame) -> DataFrame:
    """Store and return the raw rows that cleaning rejects, each with its rejection reason."""
    rejected_df = cleaning.get_rejected_shipments(
        raw, cleaning.compute_profit_bounds(raw)
    )
    return workspace.quarantine.store("rejected_shipments", rejected_df)


def enrich(
    workspace: Workspace,
    cleaned: DataFrame,
    service: WeatherService,
    policy: LookupPolicy = LookupPolicy(),
) -> DataFrame:
    """Overwrite the enriched table and return it. Nothing is published if `cleaned` is empty.

    Each distinct coordinate is looked up once. The responses, including failures, are persisted
    as `weather_answers` before they are joined to the shipments.
    """
    if cleaned.isEmpty():
        log.warning("there are no cleaned rows to enrich")
        return weather.add_null_weather(cleaned)
    draft = workspace.enriched.rebuild()
    responses_df = look_up_weather(
        workspace, weather.get_distinct_coordinates(cleaned), service, policy
    )
    weather_df = draft.write("weather_answers", responses_df)
    with wide_row_settings(cleaned.sparkSession):
        enriched = draft.write("enriched", weather.add_weather(cleaned, weather_df))
    publish_with_backup(draft, workspace.backup("enriched"))
    return enriched


def look_up_weather(
    workspace: Workspace,
    coordinates_df: DataFrame,
    service: WeatherService,
    policy: LookupPolicy,
) -> DataFrame:
    """Return the weather readings for each coordinate pair.

    `attempts` covers this call only, and `source` is 'cache', 'fetched' or 'failed'.
    Failures are cached too, so no pair is looked up twice when caching is enabled.
    """

    def fetch(df: DataFrame) -> DataFrame:
        responses_df = service.look_up(df, policy.max_attempts)
        source_expr = "if(succeeded, 'fetched', 'failed') AS source"
        return responses_df.selectExpr(
            *COORDINATES, *WEATHER_COLUMNS, source_expr, "attempts"
        )

    if not policy.use_cache:
        return fetch(coordinates_df)
    draft = workspace.weather_cache.revise()
    keys_df = materialize(coordinates_df.select(*COORDINATES))
    if draft.has("weather_cache"):
        cache_df = draft.read("weather_cache")
    else:
        cache_df = create_small_dataframe(workspace.spark, [], WEATHER_CACHE)
    fetched_df = materialize(fetch(keys_df.join(cache_df, list(COORDINATES), "anti")))
    draft.append("weather_cache", fetched_df.select(*COORDINATES, *WEATHER_COLUMNS))
    draft.publish()
    cache_hits_df = cache_df.join(keys_df, list(COORDINATES), "semi")
    return fetched_df.unionByName(
        cache_hits_df.selectExpr("*", "'cache' AS source", "0 AS attempts")
    )


def extend_weather_cache(
    workspace: Workspace, cleaned: DataFrame, service: WeatherService
) -> DataFrame:
    """Warm the weather cache before enrichment by looking up uncached shipment coordinates.

    Returns the full cache, with `source` set to 'cache' for existing entries and 'fetched' for new.
    """
    policy = LookupPolicy(use_cache=True)
    responses_df = look_up_weather(
        workspace, weather.get_distinct_coordinates(cleaned), service, policy
    )
    fetched_df = responses_df.filter("source != 'cache'").selectExpr(
        *COORDINATES, "'fetched' AS source"
    )
    cache_df = workspace.weather_cache.read("weather_cache")
    return cache_df.join(fetched_df, list(COORDINATES), "left").fillna(
        {"source": "cache"}
    )


def _append_raw_lines(
    draft: Draft, files_df: DataFrame, lines_df: DataFrame, first_row_id: int
) -> DataFrame:
    parsed_df, rejected_df = exports.parse_export_lines(lines_df, first_row_id)
    write_tasks = [
        lambda: draft.append("raw", parsed_df),
        lambda: draft.append("rejected_lines", rejected_df),
        lambda: draft.append("loaded_files", files_df.select("file_name").distinct()),
    ]
    with wide_row_settings(lines_df.sparkSession):
        raw, _, _ = run_concurrently(lines_df.sparkSession, write_tasks)
    draft.publish()
    return raw
