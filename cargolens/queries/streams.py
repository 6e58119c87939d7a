"""Queries that run each streaming job on replayed input until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import cleaning
from cargolens.operators.dimensions import KEY_COLUMNS
from cargolens.operators.model import QUICK_SETTINGS, BoostingSettings
from cargolens.plans.warehouse import read_star
from cargolens.plans.workspace import Workspace
from cargolens.queries import inputs
from cargolens.schemas import COORDINATES, ORDER_LINE_KEY, WEATHER_COLUMNS
from cargolens.sources import exports
from cargolens.sources.tables import read_table
from cargolens.streaming import monitoring, scoring, staging, warehouse
from cargolens.streaming.replay import files_per_batch, replay, replay_table


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports from the landing directory as typed rows, a few files per micro-batch."""
    landing_dir = inputs.write_exports_to_landing(spark, data_dir)
    file_count = exports.list_exports(spark, landing_dir).count()
    lines_stream = exports.stream_lines(spark, landing_dir, files_per_batch(file_count))
    return staging.ingest_exports(Workspace.temporary(spark), lines_stream).catch_up()


def stream_dedup_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's first version and occurrence count, regardless of arrival order."""
    raw_df = inputs.read_raw_shipments(spark, data_dir)
    raw_stream = replay(
        raw_df.select("row_id", *ORDER_LINE_KEY, "sales", "profit_per_order", "label")
    )
    return staging.first_order_lines(Workspace.temporary(spark), raw_stream).catch_up()


def stream_clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich a stream of raw rows and return the enriched layer's main columns."""
    raw_df = inputs.read_raw_shipments(spark, data_dir)
    profit_bounds = cleaning.compute_profit_bounds(raw_df)
    service = inputs.create_weather_service(spark, data_dir)
    raw_stream = replay_table(spark, data_dir, "raw_shipments")
    job = staging.clean_and_enrich(
        Workspace.temporary(spark), raw_stream, profit_bounds, service
    )
    return job.catch_up().select(
        "row_id",
        *ORDER_LINE_KEY,
        "payment_type",
        "order_date_parsed",
        "shipping_date_parsed",
        "delivery_time",
        "delivery_status_binary",
        "weather_join_key",
        "sales",
        "profit_per_order",
        *COORDINATES,
        *WEATHER_COLUMNS,
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema in micro-batches and return the fact rows with their main attributes."""
    workspace = Workspace.temporary(spark)
    raw_df = inputs.read_raw_shipments(spark, data_dir)
    profit_bounds = cleaning.compute_profit_bounds(raw_df)
    service = inputs.create_weather_service(spark, data_dir)
    warehouse.load_star(workspace, replay(raw_df), profit_bounds, service).catch_up()
    measures = ["sales", "profit_per_order", "delivery_status_binary"]
    attributes = [
        "customer_id",
        "customer_segment",
        "product_card_id",
        "product_price",
        "market",
        "order_region",
        "payment_type",
        "shipping_mode",
        "order_country",
        "temp",
    ]
    facts_df = read_star(workspace.warehouse).facts(*attributes)
    return facts_df.select("row_id", *KEY_COLUMNS.values(), *measures, *attributes)


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate KPIs by shipping date and market from a stream of cleaned rows."""
    cleaned_df = inputs.build_cleaned_shipments(spark, data_dir).select(
        "shipping_date_parsed",
        "market",
        "shipping_mode",
        "sales",
        "profit_per_order",
        "delivery_status_binary",
    )
    return monitoring.monitor_daily_kpis(
        Workspace.temporary(spark), replay(cleaned_df)
    ).catch_up()


def stream_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's completeness and validity as its lines arrive across micro-batches."""
    lines_stream = replay(read_table(spark, data_dir, "export_lines"))
    return monitoring.monitor_export_quality(
        Workspace.temporary(spark), lines_stream
    ).catch_up()


def stream_weather_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each coordinate's latest valid reading and return the updated weather cache."""
    workspace = Workspace.temporary(spark)
    staging.seed_weather_cache(workspace, read_table(spark, data_dir, "weather_cache"))
    responses_stream = replay(read_table(spark, data_dir, "weather_responses"))
    return (
        staging.update_weather_cache(workspace, responses_stream)
        .catch_up()
        .drop("requested_at")
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_SETTINGS
) -> DataFrame:
    """Store one prediction per what-if request, even for duplicate or late-arriving requests."""
    workspace = inputs.create_workspace_with_model(
        inputs.build_cleaned_shipments(spark, data_dir), settings
    )
    requests_stream = replay(read_table(spark, data_dir, "scoring_requests"))
    return (
        scoring.answer_requests(workspace, requests_stream)
        .catch_up()
        .drop("p_on_time", "confidence")
    )


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily accuracy and calibration by model version from a stream of predictions."""
    predictions_stream = replay(read_table(spark, data_dir, "prediction_log"))
    return monitoring.monitor_model_accuracy(
        Workspace.temporary(spark), predictions_stream
    ).catch_up()
