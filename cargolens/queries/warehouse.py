"""Queries that build, refresh and publish the star schema warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import dimensions, weather
from cargolens.operators.lookups import Lookup, join_lookups
from cargolens.operators.star import FACT_TABLE
from cargolens.plans import audit, incremental, refresh, runs, staging, warehouse
from cargolens.plans.workspace import Workspace
from cargolens.queries import inputs
from cargolens.schemas import COORDINATES, WEATHER_COLUMNS
from cargolens.session import run_concurrently
from cargolens.sources.database import Database, embedded_url

JDBC_URL_SETTING = "spark.cargolens.jdbc.url"


def daily_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the exports and return the fact rows with their main attributes."""
    workspace = Workspace.temporary(spark, with_backup=True)
    service = inputs.create_weather_service(spark, data_dir)
    refresh.run_refresh(
        workspace, inputs.write_exports_to_landing(spark, data_dir), service
    )
    measures = ["sales", "profit_per_order", "delivery_time", "delivery_status_binary"]
    attributes = [
        "customer_id",
        "customer_segment",
        "product_card_id",
        "market",
        "payment_type",
        "shipping_mode",
        "temp",
    ]
    facts_df = warehouse.read_star(workspace.warehouse).facts(*attributes)
    return facts_df.select(
        "row_id", *dimensions.KEY_COLUMNS.values(), *measures, *attributes
    )


def monitored_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the raw table, then the exports, and return both runs' quality check results."""
    workspace = Workspace.temporary(spark)
    service = inputs.create_weather_service(spark, data_dir)

    def refresh_from(source: str | DataFrame) -> None:
        refresh.run_refresh(workspace, source, service, last_stage="load")

    raw_df = inputs.read_raw_shipments(spark, data_dir)
    _, landing_dir = run_concurrently(
        spark,
        [
            lambda: refresh_from(raw_df),
            lambda: inputs.write_exports_to_landing(spark, data_dir),
        ],
    )
    refresh_from(landing_dir)
    return runs.read_check_results(workspace)


def refresh_with_weather_recovery(
    spark: SparkSession, data_dir: str, max_attempts: int = 3
) -> DataFrame:
    """Refresh with caching and retries, and return each fact row's weather and lookup source."""
    workspace = inputs.create_workspace_with_cache(spark, data_dir)
    landing_dir = inputs.write_exports_to_landing(spark, data_dir)
    service = inputs.create_weather_service(spark, data_dir)
    policy = staging.LookupPolicy(max_attempts, use_cache=True)
    refresh.run_refresh(
        workspace, landing_dir, service, policy=policy, last_stage="load"
    )

    enriched_layer = workspace.enriched.current()
    source_lookup = Lookup(
        enriched_layer.read("weather_answers").drop(*WEATHER_COLUMNS), COORDINATES
    )
    unmatched_defaults = {"source": "no_coordinate", "attempts": 0}
    enriched_df = join_lookups(enriched_layer.read("enriched"), source_lookup).fillna(
        unmatched_defaults
    )
    member_aliases = {name: f"member_{name}" for name in WEATHER_COLUMNS}
    facts_df = (
        warehouse.read_star(workspace.warehouse)
        .facts(*WEATHER_COLUMNS)
        .withColumnsRenamed(member_aliases)
    )
    return facts_df.join(enriched_df, "row_id").select(
        "row_id",
        "weather_key",
        *COORDINATES,
        "source",
        "attempts",
        *WEATHER_COLUMNS,
        *member_aliases.values(),
    )


def warehouse_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from the raw table, reload it from the exports and report the changes."""
    workspace = Workspace.temporary(spark)
    service = inputs.create_weather_service(spark, data_dir)
    enriched_df = workspace.enriched.store(
        "enriched", inputs.build_enriched_shipments(spark, data_dir)
    )
    warehouse.load(workspace, enriched_df)
    refresh.run_refresh(
        workspace,
        inputs.write_exports_to_landing(spark, data_dir),
        service,
        last_stage="load",
    )
    return audit.audit_last_load(workspace).drop("natural_key", "old_load", "new_load")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from the enriched staging table and return the published fact table."""
    workspace = Workspace.temporary(spark)
    enriched_df = workspace.enriched.store(
        "enriched", inputs.build_enriched_shipments(spark, data_dir)
    )
    return warehouse.load(workspace, enriched_df).fact


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports incrementally, preserving existing keys, and return the fact table."""
    workspace = Workspace.temporary(spark)
    service = inputs.create_weather_service(spark, data_dir)

    def load_history() -> None:
        raw_df = staging.import_raw(
            workspace, inputs.read_raw_shipments(spark, data_dir)
        )
        warehouse.load(
            workspace,
            staging.enrich(workspace, staging.clean(workspace, raw_df), service),
        )

    _, landing_dir = run_concurrently(
        spark, [load_history, lambda: inputs.write_exports_to_landing(spark, data_dir)]
    )
    return incremental.load_exports_incrementally(workspace, landing_dir, service).fact


def publish_warehouse_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema to a database twice and read back the fact table.

    The connection URL comes from `spark.cargolens.jdbc.url`. If unset, an embedded database is
    used, which only works when tasks run in the driver process (local mode).
    """
    database = Database(
        spark, spark.conf.get(JDBC_URL_SETTING, None) or embedded_url(spark)
    )
    workspace = inputs.create_loaded_workspace(
        inputs.build_enriched_shipments(spark, data_dir)
    )
    warehouse.publish_to_database(workspace, database)
    warehouse.publish_to_database(workspace, database)
    return database.read(FACT_TABLE, split_by="row_id")


def ml_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's modelling view: each shipment's raw label and main attributes."""
    workspace = inputs.create_loaded_workspace(
        inputs.build_enriched_shipments(spark, data_dir)
    )
    return workspace.dw.read(warehouse.MODELLING_VIEW)


def dim_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market dimension, taking each market's region from its first shipment."""
    return _materialize_dimension(
        dimensions.MARKET.build(inputs.build_cleaned_shipments(spark, data_dir))
    )


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment dimension: one row per accepted payment type, plus a catch-all row."""
    return _materialize_dimension(
        dimensions.PAYMENT.build(inputs.build_cleaned_shipments(spark, data_dir))
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per distinct order or shipping date."""
    return _materialize_dimension(
        dimensions.build_time_dimension(inputs.build_cleaned_shipments(spark, data_dir))
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the first record for each customer."""
    return _materialize_dimension(
        dimensions.CUSTOMER.build(inputs.build_cleaned_shipments(spark, data_dir))
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the first record for each product."""
    return _materialize_dimension(
        dimensions.PRODUCT.build(inputs.build_cleaned_shipments(spark, data_dir))
    )


def dim_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping dimension: one row per shipping mode and destination."""
    shipments_df = weather.round_coordinates(
        inputs.build_cleaned_shipments(spark, data_dir)
    )
    return _materialize_dimension(dimensions.SHIPPING.build(shipments_df))


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather dimension from the first shipment per shipping date and destination state."""
    return _materialize_dimension(
        dimensions.WEATHER.build(inputs.build_enriched_shipments(spark, data_dir))
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the order line count and dimension cardinalities for a load of the raw table."""
    return dimensions.estimate_cardinalities(inputs.read_raw_shipments(spark, data_dir))


def _materialize_dimension(dimension_df: DataFrame) -> DataFrame:
    """Write a standalone dimension with a load timestamp and return it without that column."""
    dataset = Workspace.temporary(dimension_df.sparkSession).dataset("dimension")
    return dataset.store("members", warehouse.add_load_timestamp(dimension_df)).drop(
        "created_at"
    )
