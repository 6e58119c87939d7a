"""Helpers that build query inputs from the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cargolens.functions.numbers import nullify_non_finite
from cargolens.operators import cleaning, features, ingestion, weather
from cargolens.operators.lookups import find_hot_keys, materialize_unless_small
from cargolens.operators.model import QUICK_SETTINGS, BoostingSettings, DelayModel
from cargolens.operators.star import select_star_inputs
from cargolens.plans import training, warehouse
from cargolens.plans.workspace import Workspace
from cargolens.schemas import COORDINATES
from cargolens.sources import exports
from cargolens.sources.models import save_model
from cargolens.sources.scratch import materialize, scratch_path
from cargolens.sources.tables import read_table
from cargolens.sources.weather_service import RecordedWeather


def read_raw_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_shipments")


def build_cleaned_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned layer lazily, so queries read and shuffle only the columns they use."""
    return cleaning.clean_shipments(read_raw_shipments(spark, data_dir))


def create_weather_service(spark: SparkSession, data_dir: str) -> RecordedWeather:
    return RecordedWeather(read_table(spark, data_dir, "weather_responses"))


def build_enriched_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched layer lazily. Hot keys come from the raw rows to avoid cleaning twice."""
    weather_df = materialize_unless_small(
        create_weather_service(spark, data_dir).first_answers()
    )
    hot_keys = find_hot_keys(
        weather.round_coordinates(read_raw_shipments(spark, data_dir)), COORDINATES
    )
    return weather.add_weather(
        build_cleaned_shipments(spark, data_dir), weather_df, hot_keys
    )


def build_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's feature matrix lazily."""
    return features.feature_matrix(
        features.add_shipment_features(build_cleaned_shipments(spark, data_dir))
    )


def write_exports_to_landing(spark: SparkSession, data_dir: str) -> str:
    """Write the exports as CSV files to a new landing directory and return its path."""
    landing_dir = scratch_path(spark, "landing")
    exports.land_exports(read_table(spark, data_dir, "export_lines"), landing_dir)
    return landing_dir


def read_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid export lines, with `row_id` as the composite sort key that merges require."""
    valid_df = ingestion.filter_valid_lines(read_table(spark, data_dir, "export_lines"))
    keyed_df = valid_df.select(
        struct("file_name", "line_id").alias("row_id"), "line_text"
    )
    return ingestion.parse_lines(keyed_df)


def create_loaded_workspace(
    enriched_df: DataFrame, with_backup: bool = False
) -> Workspace:
    """Create a temporary workspace and load its warehouse from the enriched rows."""
    workspace = Workspace.temporary(enriched_df.sparkSession, with_backup)
    warehouse.load(workspace, materialize(select_star_inputs(enriched_df)))
    return workspace


def create_workspace_with_cache(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace with a weather cache seeded from previous runs."""
    workspace = Workspace.temporary(spark)
    cache_df = nullify_non_finite(read_table(spark, data_dir, "weather_cache"))
    workspace.weather_cache.store("weather_cache", cache_df)
    return workspace


def fit_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_SETTINGS
) -> tuple[DelayModel, DataFrame]:
    """Fit a model on the training split and return it with the full split feature matrix."""
    return training.split_and_fit(build_labelled_features(spark, data_dir), settings)


def create_workspace_with_model(
    cleaned_df: DataFrame, settings: BoostingSettings
) -> Workspace:
    """Create a temporary workspace and publish a model trained on the cleaned rows."""
    workspace = Workspace.temporary(cleaned_df.sparkSession)
    features_df = features.feature_matrix(features.add_shipment_features(cleaned_df))
    model, _ = training.split_and_fit(features_df, settings)
    save_model(workspace.model, model)
    return workspace
