"""Queries for dashboard metrics and delay analysis."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import delays, reporting, weather
from cargolens.operators.reporting import (
    SUMMARY_MEASURES,
    FILTER_ATTRIBUTES,
    DashboardFilters,
)
from cargolens.operators.star import VirtualStar
from cargolens.plans import dashboard
from cargolens.plans.workspace import Workspace
from cargolens.queries import inputs
from cargolens.sources.scratch import materialize

WINTER_FILTERS = DashboardFilters(
    markets=("Avrenia", "Dovrath"),
    shipping_modes=("Standard Class", "Second Class"),
    first_day=datetime.date(2022, 11, 1),
    last_day=datetime.date(2023, 2, 28),
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, filters: DashboardFilters = DashboardFilters()
) -> DataFrame:
    """Compute all dashboard metrics from the warehouse's Parquet files."""
    return dashboard.compute_dashboard_metrics(
        _build_warehouse(spark, data_dir), filters
    )


def reporting_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact rows with their market, shipping mode, customer segment and date."""
    return dashboard.read_reporting_table(_build_warehouse(spark, data_dir))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's filter options: markets, shipping modes and date range."""
    return reporting.get_filter_options(_build_report(spark, data_dir))


def slice_shipments(
    spark: SparkSession, data_dir: str, filters: DashboardFilters = WINTER_FILTERS
) -> DataFrame:
    """Filter shipments by market, shipping mode and date range."""
    return filters.apply(_build_report_with_segments(spark, data_dir)).select(
        "row_id",
        *reporting.REPORT_ATTRIBUTES,
        "order_date",
        *SUMMARY_MEASURES,
        "delivery_status_binary",
    )


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery KPIs: orders, sales, profit and on-time delivery rate."""
    return reporting.compute_delivery_kpis(_build_default_view(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit and order volume by customer segment."""
    return reporting.segment_summary(
        reporting.apply_default_filters(_build_report_with_segments(spark, data_dir))
    )


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for sales, profit and quantity, with exact quartiles."""
    measures_df = materialize(
        _build_default_view(spark, data_dir).select(*SUMMARY_MEASURES)
    )
    return reporting.compute_summary_statistics(measures_df)


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of sales, profit and quantity by market."""
    return reporting.compute_approx_statistics(
        _build_default_view(spark, data_dir), by="market"
    )


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit, orders and delay rate by market."""
    return reporting.market_summary(_build_default_view(spark, data_dir))


def shipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average sales, average profit and sales per unit by shipping mode."""
    return reporting.summarize_by_shipping_mode(_build_default_view(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit, orders and delay rate by shipping month."""
    return reporting.compute_monthly_trend(_build_default_view(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and profit histograms with 20 equal-width bins."""
    measures = ["sales", "profit_per_order"]
    measures_df = materialize(_build_default_view(spark, data_dir).select(measures))
    return reporting.compute_histogram(measures_df, measures)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the KPIs for every combination of market, shipping mode and month."""
    return dashboard.publish_kpi_cube(
        Workspace.temporary(spark), _build_report(spark, data_dir)
    )


def market_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's delay rate over shipments with a known outcome."""
    return delays.market_delay_rate(inputs.build_cleaned_shipments(spark, data_dir))


def weather_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delay rate and delivery time by weather condition and temperature band."""
    star = VirtualStar(inputs.build_enriched_shipments(spark, data_dir))
    measures = ["delivery_time", "delivery_status_binary"]
    return delays.weather_delays(star.stored(["weather", "temp"], measures))


def worst_shipping_lanes(
    spark: SparkSession, data_dir: str, min_known_outcomes: int = 10
) -> DataFrame:
    """Return the ten destinations with the highest delay rate for each shipping mode."""
    return delays.worst_lanes(
        inputs.build_cleaned_shipments(spark, data_dir), min_known_outcomes
    )


def top_products_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's five best-selling products, with profit and delay metrics."""
    return delays.top_products(inputs.build_cleaned_shipments(spark, data_dir))


def customer_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales and delivery metrics by customer."""
    return delays.customer_profiles(inputs.build_cleaned_shipments(spark, data_dir))


def delivery_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order-to-ship days by shipping mode and quarter, with percentiles up to p99."""
    return delays.delivery_times(inputs.build_cleaned_shipments(spark, data_dir))


def _build_warehouse(spark: SparkSession, data_dir: str) -> Workspace:
    """Load a warehouse, skipping weather lookups because the dashboard does not use them."""
    return inputs.create_loaded_workspace(
        weather.add_null_weather(inputs.build_cleaned_shipments(spark, data_dir))
    )


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting table in a single pass, omitting the customer segment to avoid a join."""
    star = VirtualStar(inputs.build_cleaned_shipments(spark, data_dir))
    return reporting.build_reporting_table(star, FILTER_ATTRIBUTES)


def _build_report_with_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    star = VirtualStar(inputs.build_cleaned_shipments(spark, data_dir))
    measures = [*SUMMARY_MEASURES, "delivery_status_binary"]
    return reporting.build_reporting_table(
        star.stored(reporting.REPORT_ATTRIBUTES, measures)
    )


def _build_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.apply_default_filters(_build_report(spark, data_dir))
