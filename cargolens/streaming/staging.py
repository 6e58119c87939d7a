"""Update the staging tables incrementally as exports, raw rows and weather responses arrive."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cargolens.functions.numbers import nullify_non_finite
from cargolens.functions.sql_text import with_columns
from cargolens.operators import cleaning, ingestion, weather
from cargolens.operators.lookups import find_hot_keys, materialize_unless_small
from cargolens.operators.ordering import first_per_key, deduplicate_wide_rows
from cargolens.plans.staging import LookupPolicy, look_up_weather
from cargolens.plans.workspace import Workspace
from cargolens.schemas import (
    BOOLEAN,
    COORDINATES,
    ORDER_LINE_KEY,
    WEATHER_COLUMNS,
    TEXT,
    build_schema,
)
from cargolens.sources.keyed_tables import KeyedTable
from cargolens.sources.scratch import materialize
from cargolens.sources.weather_service import WeatherService
from cargolens.streaming.jobs import StreamJob, build_append_job, build_upsert_job

_EXPORT_LINES_PATH = "streams/export_lines"
_CACHE_COLUMNS = (*COORDINATES, "response_id", *WEATHER_COLUMNS, "requested_at")


def ingest_exports(workspace: Workspace, lines_df: DataFrame) -> StreamJob:
    """Append accepted export lines as typed rows, and quarantine rejected lines as raw text.

    Both go to one sink, in separate partitions, so they are committed together.
    """
    classified_df = with_columns(
        ingestion.classify_lines(lines_df),
        rejected_text="if(rejected, line_text, NULL)",
        line_text="if(rejected, NULL, line_text)",
    )
    job_dir = f"{workspace.root}/{_EXPORT_LINES_PATH}"
    job = build_append_job(
        ingestion.parse_lines(classified_df), job_dir, partition_by=("rejected",)
    )

    def read_accepted_rows() -> DataFrame:
        return job.read().filter("NOT rejected").drop("rejected", "rejected_text")

    return replace(job, read=read_accepted_rows)


def read_rejected_export_lines(workspace: Workspace) -> DataFrame:
    """Read the lines quarantined by `ingest_exports`."""
    schema = build_schema(file_name=TEXT, rejected_text=TEXT, rejected=BOOLEAN)
    lines_df = workspace.spark.read.schema(schema).parquet(
        f"{workspace.root}/{_EXPORT_LINES_PATH}/table"
    )
    return lines_df.filter("rejected").selectExpr(
        "file_name", "rejected_text AS line_text"
    )


def first_order_lines(workspace: Workspace, raw: DataFrame) -> StreamJob:
    """Maintain the first row and the row count of each order line, regardless of arrival order."""
    table = KeyedTable(workspace.dataset("streams/order_lines"), ORDER_LINE_KEY)
    return build_upsert_job(
        cleaning.deduplicate_order_lines(raw), table, large_state=True
    )


def clean_and_enrich(
    workspace: Workspace,
    raw: DataFrame,
    fences: cleaning.ProfitBounds,
    service: WeatherService,
) -> StreamJob:
    """Maintain the table behind `read_enriched_rows`, using fixed profit outlier bounds.

    The table stores the earliest row seen for each order line, even if it failed validation, so
    that its later duplicates are still dropped. The table is therefore the job's only state.
    """
    enrich = partial(enrich_batch, workspace, fences=fences, service=service)
    job = build_upsert_job(raw, _enriched_lines_table(workspace), per_batch=enrich)
    return replace(job, read=lambda: cleaning.survivors(job.read()))


def read_enriched_rows(workspace: Workspace) -> DataFrame:
    """Read the valid rows written so far by `clean_and_enrich`, ready for a warehouse load."""
    return cleaning.survivors(_enriched_lines_table(workspace).read())


def enrich_batch(
    workspace: Workspace,
    batch: DataFrame,
    fences: cleaning.ProfitBounds,
    service: WeatherService,
) -> DataFrame:
    """Return the batch's first row per order line, with its weather and any rejection `reason`.

    The service is called only for coordinates of valid rows that miss the weather cache.
    """
    validated_df = materialize(
        cleaning.conform_to_cleaned_schema(cleaning.validate_rows(batch, fences))
    )
    deduplicated_df = deduplicate_wide_rows(validated_df, ORDER_LINE_KEY)
    coordinates_df = weather.get_distinct_coordinates(
        cleaning.survivors(deduplicated_df)
    )
    weather_df = look_up_weather(
        workspace, coordinates_df, service, LookupPolicy(use_cache=True)
    )
    hot_keys = find_hot_keys(weather.round_coordinates(validated_df), COORDINATES)
    return weather.add_weather(
        deduplicated_df, materialize_unless_small(weather_df), hot_keys
    )


def seed_weather_cache(workspace: Workspace, cache_df: DataFrame) -> None:
    """Seed the streaming cache with undated entries, which any valid reading supersedes."""
    null_columns = {
        "response_id": lit(None).cast("bigint"),
        "requested_at": lit(None).cast("timestamp"),
    }
    seed_df = nullify_non_finite(cache_df).withColumns(null_columns)
    _weather_cache_table(workspace).replace(seed_df.select(*_CACHE_COLUMNS))


def update_weather_cache(workspace: Workspace, responses_df: DataFrame) -> StreamJob:
    """Maintain each coordinate's latest reading with a temperature, regardless of arrival order."""

    def get_latest_readings(batch: DataFrame) -> DataFrame:
        readings_df = weather.get_valid_readings(batch).filter(col("temp").isNotNull())
        return first_per_key(
            readings_df.select(*_CACHE_COLUMNS),
            COORDINATES,
            weather.latest_reading_order(),
        )

    return build_upsert_job(
        responses_df, _weather_cache_table(workspace), per_batch=get_latest_readings
    )


def _enriched_lines_table(workspace: Workspace) -> KeyedTable:
    return KeyedTable(
        workspace.dataset("streams/enriched"), ORDER_LINE_KEY, precedence=["row_id"]
    )


def _weather_cache_table(workspace: Workspace) -> KeyedTable:
    dataset = workspace.dataset("streams/weather_cache")
    return KeyedTable(dataset, COORDINATES, precedence=weather.latest_reading_order())
