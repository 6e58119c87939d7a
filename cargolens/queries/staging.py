"""Queries that ingest, clean and merge order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cargolens.operators import cleaning, ingestion
from cargolens.operators.lookups import Lookup, join_lookups
from cargolens.plans import incremental, staging
from cargolens.plans.workspace import Workspace
from cargolens.queries import inputs
from cargolens.sources.scratch import materialize
from cargolens.sources.tables import read_table


def ingest_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports into the raw staging table as typed rows numbered in file order."""
    return staging.ingest(
        Workspace.temporary(spark), inputs.write_exports_to_landing(spark, data_dir)
    )


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines rejected at ingestion, each with the error to fix upstream."""
    return ingestion.explain_rejections(read_table(spark, data_dir, "export_lines"))


def append_export_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the same exports twice and return the raw table. The append must be idempotent."""
    workspace = Workspace.temporary(spark)
    staging.import_raw(workspace, inputs.read_raw_shipments(spark, data_dir))
    landing_dir = inputs.write_exports_to_landing(spark, data_dir)
    staging.append_exports(workspace, landing_dir)
    return staging.append_exports(workspace, landing_dir)


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned layer: one valid row per order line, with normalized IDs and parsed dates."""
    return staging.clean(
        Workspace.temporary(spark), inputs.read_raw_shipments(spark, data_dir)
    )


def dedup_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, keeping the first row of each and counting its occurrences."""
    return cleaning.deduplicate_order_lines(inputs.read_raw_shipments(spark, data_dir))


def parse_shipment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's dates and derive its delivery time and weather join key."""
    return cleaning.parse_dates(inputs.read_raw_shipments(spark, data_dir)).selectExpr(
        "row_id",
        "order_date_parsed",
        "shipping_date_parsed",
        f"{cleaning.DATES_VALID} AS dates_valid",
        f"{cleaning.DELIVERY_TIME} AS delivery_time",
        f"{cleaning.WEATHER_JOIN_KEY} AS weather_join_key",
    )


def profit_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact profit quartiles, the outlier bounds used in cleaning and excluded row counts."""
    population_df = materialize(
        cleaning.get_profit_population(inputs.read_raw_shipments(spark, data_dir))
    )
    return cleaning.build_profit_bounds_report(
        population_df, cleaning.compute_exact_bounds(population_df)
    )


def approx_profit_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profit outlier bounds from approximate quartiles, with exact outlier counts."""
    population_df = materialize(
        cleaning.get_profit_population(inputs.read_raw_shipments(spark, data_dir))
    )
    report_df = cleaning.build_profit_bounds_report(
        population_df, cleaning.compute_approx_bounds(population_df)
    )
    return report_df.drop("bad_margin", "kept")


def rejected_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw rows, each with the first cleaning rule it failed."""
    rejected_df = staging.quarantine(
        Workspace.temporary(spark), inputs.read_raw_shipments(spark, data_dir)
    )
    return rejected_df.select("row_id", "reason", "first_row_id")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row audit that reconciles the raw row count by cleaning rule."""
    raw_df = inputs.read_raw_shipments(spark, data_dir)
    return cleaning.build_cleaning_audit(raw_df, cleaning.compute_profit_bounds(raw_df))


def upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected order lines from the exports and return the merged table."""
    workspace = Workspace.temporary(spark)
    incremental.initialize_order_lines(
        workspace, inputs.read_raw_shipments(spark, data_dir)
    )
    return incremental.merge_order_lines(
        workspace, inputs.read_export_rows(spark, data_dir)
    )


def backfill_late_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving outcomes from the exports and return each cleaned row's outcome."""
    workspace = Workspace.temporary(spark)
    workspace.cleaned.store("cleaned", inputs.build_cleaned_shipments(spark, data_dir))
    late_outcomes_df = incremental.backfill_outcomes(
        workspace, inputs.read_export_rows(spark, data_dir)
    )
    joined_df = join_lookups(
        workspace.cleaned.read("cleaned"), Lookup(late_outcomes_df, ["row_id"])
    )
    is_backfilled = col("late_label").isNotNull().alias("backfilled")
    return joined_df.select("row_id", "label", "delivery_status_binary", is_backfilled)
