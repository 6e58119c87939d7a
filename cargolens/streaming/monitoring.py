"""Streaming metrics: delivery KPIs, data quality per export, and accuracy per model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cargolens.operators import evaluation, quality, reporting
from cargolens.plans.workspace import Workspace
from cargolens.sources.keyed_tables import KeyedTable
from cargolens.streaming.jobs import StreamJob, build_upsert_job


def monitor_daily_kpis(workspace: Workspace, cleaned_df: DataFrame) -> StreamJob:
    """Maintain delivery KPIs per ship date and market."""
    keys = ["ship_date", "market"]
    filtered_df = reporting.apply_default_filters(cleaned_df).withColumnRenamed(
        "shipping_date_parsed", "ship_date"
    )
    table = KeyedTable(workspace.dataset("streams/daily_kpis"), keys)
    return build_upsert_job(reporting.compute_delivery_kpis(filtered_df, *keys), table)


def monitor_export_quality(workspace: Workspace, lines_df: DataFrame) -> StreamJob:
    """Maintain completeness and validity check results for each export as its lines arrive."""
    table = KeyedTable(workspace.dataset("streams/export_quality"), ["file_name"])
    return build_upsert_job(quality.run_export_checks(lines_df), table)


def monitor_model_accuracy(
    workspace: Workspace, prediction_log: DataFrame
) -> StreamJob:
    """Maintain accuracy and calibration per model version and UTC day, ignoring duplicates."""
    keys = ["model_version", "day"]
    metrics_df = evaluation.classification_metrics(
        evaluation.get_logged_outcomes(prediction_log), keys
    )
    output_df = metrics_df.select(
        *keys,
        "predictions",
        col("row_count").alias("usable"),
        "accuracy",
        "f1",
        "rmse",
        "mean_score",
        "delay_rate",
    )
    table = KeyedTable(workspace.dataset("streams/model_accuracy"), keys)
    return build_upsert_job(output_df, table, large_state=True)
