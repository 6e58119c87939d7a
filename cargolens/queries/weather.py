"""Weather lookup and enrichment queries that use recorded responses instead of the live service."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.functions.numbers import nullify_non_finite
from cargolens.operators import weather
from cargolens.plans import staging
from cargolens.plans.workspace import Workspace
from cargolens.queries import inputs
from cargolens.schemas import COORDINATES, WEATHER_COLUMNS
from cargolens.sources.scratch import materialize
from cargolens.sources.tables import read_table


def enrich_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched layer: every cleaned row joined with the weather at its coordinates."""
    workspace = Workspace.temporary(spark, with_backup=True)
    cleaned_df = workspace.cleaned.store(
        "cleaned", inputs.build_cleaned_shipments(spark, data_dir)
    )
    return staging.enrich(
        workspace, cleaned_df, inputs.create_weather_service(spark, data_dir)
    )


def distinct_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct coordinates to look up, in batches of 50 ordered by first occurrence."""
    return weather.assign_lookup_batches(
        weather.get_distinct_coordinates(
            inputs.build_cleaned_shipments(spark, data_dir)
        )
    )


def parse_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the temperature, humidity and weather condition from each recorded response."""
    responses_df = nullify_non_finite(read_table(spark, data_dir, "weather_responses"))
    return weather.parse_responses(responses_df).select(
        "response_id", *COORDINATES, "ok", *WEATHER_COLUMNS
    )


def weather_cache_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up weather for cache misses only and return the updated cache."""
    workspace = inputs.create_workspace_with_cache(spark, data_dir)
    service = inputs.create_weather_service(spark, data_dir)
    return staging.extend_weather_cache(
        workspace, inputs.build_cleaned_shipments(spark, data_dir), service
    )


def weather_retry_lookup(
    spark: SparkSession, data_dir: str, max_attempts: int = 3
) -> DataFrame:
    """Look up the weather for each coordinate, retrying failed requests."""
    coordinates_df = weather.get_distinct_coordinates(
        inputs.build_cleaned_shipments(spark, data_dir)
    )
    return (
        inputs.create_weather_service(spark, data_dir)
        .look_up(coordinates_df, max_attempts)
        .drop("answered")
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipment weather coverage by market, including the reasons for missing data."""
    location_counts_df = materialize(
        weather.count_shipments_by_location(
            inputs.build_cleaned_shipments(spark, data_dir)
        )
    )
    coordinates_df = location_counts_df.select(*COORDINATES).dropna().distinct()
    return weather.compute_weather_coverage(
        location_counts_df,
        inputs.create_weather_service(spark, data_dir).look_up(coordinates_df),
    )


def weather_at_ship_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading at each shipment's coordinates as of its ship date, with its age."""
    cleaned_df = inputs.build_cleaned_shipments(spark, data_dir)
    shipments_df = materialize(
        cleaned_df.select("row_id", *COORDINATES, "shipping_date_parsed")
    )
    return weather.join_weather_as_of_ship_date(
        shipments_df, read_table(spark, data_dir, "weather_responses")
    )
