"""Metrics for the delivery dashboard.

In all metrics, an "order" is a fact row, `order_date` is the shipping date, and shipments that
were early or whose outcome is unknown count as on time.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cargolens.functions.dates import (
    python_date_to_key,
    from_date_key,
    format_year_month,
)
from cargolens.functions.numbers import round_half_even
from cargolens.functions.sql_text import with_columns, sql_literal
from cargolens.operators.quantiles import compute_exact_quantiles
from cargolens.operators.star import FactSource
from cargolens.schemas import DOUBLE, INT, TEXT, build_schema
from cargolens.session import create_small_dataframe

FILTER_ATTRIBUTES = ("market", "shipping_mode")
REPORT_ATTRIBUTES = (*FILTER_ATTRIBUTES, "customer_segment")
SUMMARY_MEASURES = ("sales", "profit_per_order", "order_item_quantity")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


@dataclass(frozen=True)
class DashboardFilters:
    """Dashboard filter selections. Empty lists and incomplete date ranges are ignored."""

    markets: Sequence[str] = ()
    shipping_modes: Sequence[str] = ()
    first_day: datetime.date | None = None
    last_day: datetime.date | None = None

    @property
    def date_keys(self) -> tuple[int, int] | None:
        """The start and end date keys, or None if either date is unset."""
        if self.first_day and self.last_day:
            return python_date_to_key(self.first_day), python_date_to_key(self.last_day)
        return None

    def apply(self, report: DataFrame) -> DataFrame:
        """Apply the filters. Dates are filtered on `date_key` to allow predicate pushdown."""
        if self.markets:
            report = report.filter(col("market").isin(*self.markets))
        if self.shipping_modes:
            report = report.filter(col("shipping_mode").isin(*self.shipping_modes))
        if self.date_keys:
            report = report.filter(col("date_key").between(*self.date_keys))
        return report


def build_reporting_table(
    star: FactSource, attributes: Sequence[str] = REPORT_ATTRIBUTES
) -> DataFrame:
    """Build the denormalized dashboard table: facts, dimension attributes and a date column."""
    return with_columns(
        star.facts(*attributes),
        delivery_status_binary="if(delivery_status_binary <> -1, delivery_status_binary, 0)",
        order_date=from_date_key("date_key"),
    )


def apply_default_filters(report: DataFrame) -> DataFrame:
    """Drop rows with a null market or shipping mode, since null is never a filter option."""
    return report.dropna(
        subset=[name for name in FILTER_ATTRIBUTES if name in report.columns]
    )


def get_filter_options(report: DataFrame) -> DataFrame:
    """Return the markets, shipping modes and date range available in the dashboard filters."""
    return report.agg(
        sort_array(collect_set("market")).alias("markets"),
        sort_array(collect_set("shipping_mode")).alias("shipping_modes"),
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
    )


def compute_delivery_kpis(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Compute orders, sales, profit and on-time rate, overall or per group. Supports streaming."""
    totals_df = rows.groupBy(*by).agg(
        count("*").alias("total_orders"),
        *_sales_and_profit_totals(),
        count_if(col("delivery_status_binary") == 1).alias("delayed"),
    )
    return totals_df.withColumn("on_time_rate", _on_time_rate())


def kpi_cube(report: DataFrame) -> DataFrame:
    """Compute delivery KPIs and exact customer counts for every subset of market, mode and month.

    Rows are pre-aggregated per customer and cube cell with `compute_delivery_kpis`, which limits
    skew from high-volume customers, then repartitioned by customer. All eight grouping sets are
    built within those partitions, whereas `cube` with a distinct count would shuffle each of them.
    """
    dimensions = (*FILTER_ATTRIBUTES, "month")
    measures = ("total_orders", "total_sales", "total_profit", "delayed")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    monthly_df = report.withColumn("month", format_year_month("order_date"))
    kpis_df = compute_delivery_kpis(
        monthly_df, *dimensions, "customer_key"
    ).repartition("customer_key")
    for dimension in dimensions:
        kpis_df = kpis_df.withColumn(
            dimension, expr(f"explode(array({dimension}, NULL))")
        )
    per_customer_df = kpis_df.groupBy(*dimensions, "customer_key").agg(*sum_exprs)
    cube_df = per_customer_df.groupBy(*dimensions).agg(
        *sum_exprs, count("*").alias("customers")
    )
    return cube_df.select(
        *dimensions, *measures, _on_time_rate().alias("on_time_rate"), "customers"
    )


def segment_summary(report: DataFrame) -> DataFrame:
    """Aggregate sales, profit and order volume per customer segment, ranked by volume."""
    segments_df = _group_by_non_null(report, "customer_segment").agg(
        *_sales_and_profit_totals(), _order_count()
    )
    rank_window = Window.orderBy(desc("order_count"), "customer_segment")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return segments_df.withColumns(
        {
            "order_share": try_divide(
                "order_count", F.sum("order_count").over(total_window)
            ),
            "volume_rank": row_number().over(rank_window),
        }
    )


def market_summary(report: DataFrame) -> DataFrame:
    """Aggregate sales, profit, order count and delay rate per market."""
    markets_df = _group_by_non_null(report, "market").agg(
        *_sales_and_profit_totals(),
        _order_count(),
        F.sum("delivery_status_binary").alias("delayed_count"),
        avg("delivery_status_binary").alias("delay_rate"),
    )
    return markets_df.withColumn("delay_rate_rounded", round_half_even("delay_rate", 2))


def summarize_by_shipping_mode(report: DataFrame) -> DataFrame:
    """Compute average sales, average profit and sales per unit for each shipping mode."""
    return _group_by_non_null(report, "shipping_mode").agg(
        avg("sales").alias("avg_sales"),
        avg("profit_per_order").alias("avg_profit"),
        _order_count(),
        try_divide(F.sum("sales"), F.sum("order_item_quantity")).alias(
            "sales_per_item"
        ),
    )


def compute_monthly_trend(report: DataFrame) -> DataFrame:
    """Compute sales, profit, delay rate and order count for each month with shipments."""
    return _group_by_non_null(
        report.withColumn("month", format_year_month("order_date")), "month"
    ).agg(
        *_sales_and_profit_totals(),
        avg("delivery_status_binary").alias("delay_rate"),
        _order_count(),
    )


def compute_summary_statistics(
    rows: DataFrame, measures: Sequence[str] = SUMMARY_MEASURES
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles. Scans `rows` multiple times."""
    quartiles = compute_exact_quantiles(rows, measures, list(QUARTILES.values()))
    stats_structs = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            avg(measure).alias("mean"),
            stddev_samp(measure).alias("std"),
            F.min(measure).alias("minimum"),
            *[
                lit(q).cast("double").alias(p)
                for p, q in zip(QUARTILES, quartiles[measure])
            ],
            F.max(measure).alias("maximum"),
        )
        for measure in measures
    ]
    return rows.agg(array(*stats_structs).alias("measures")).select(inline("measures"))


def compute_approx_statistics(
    rows: DataFrame,
    by: str,
    measures: Sequence[str] = SUMMARY_MEASURES,
    relative_error: float = 0.0002,
) -> DataFrame:
    """Compute exact count, min and max plus approximate quartiles per group in a single pass."""
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / relative_error)
    )
    return (
        rows.unpivot([by], list(measures), "measure", "value")
        .groupBy(by, "measure")
        .agg(
            count("value").alias("value_count"),
            F.min("value").alias("minimum"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("value").alias("maximum"),
        )
    )


def compute_histogram(
    rows: DataFrame, measures: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram per measure, including empty bins. Scans `rows` twice.

    Each bin includes its left edge; the last bin also includes its right edge.
    """
    values_df = rows.unpivot([], list(measures), "measure", "value").dropna()
    bounds = values_df.groupBy("measure").agg(F.min("value"), F.max("value")).collect()
    bin_edges = {
        measure: _bin_edges(low, high, num_bins) for measure, low, high in bounds
    }

    def build_bin_expr(measure: str) -> Column:
        indicators = [
            f"int(value >= {sql_literal(edge)})" for edge in bin_edges[measure][1:-1]
        ]
        return when(col("measure") == measure, expr(" + ".join(["0", *indicators])))

    bin_index = coalesce(*map(build_bin_expr, bin_edges), lit(0)).alias("bin")
    counts_df = values_df.groupBy("measure", bin_index).agg(
        count("*").alias("frequency")
    )
    all_bins_df = create_small_dataframe(
        rows.sparkSession,
        [
            (name, i, edges[i], edges[i + 1])
            for name, edges in bin_edges.items()
            for i in range(num_bins)
        ],
        build_schema(measure=TEXT, bin=INT, left_edge=DOUBLE, right_edge=DOUBLE),
    )
    return all_bins_df.join(counts_df, ["measure", "bin"], "left").fillna(
        {"frequency": 0}
    )


def _bin_edges(low: float, high: float, num_bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [low + index * ((high - low) / num_bins) for index in range(num_bins)] + [
        high
    ]


def _group_by_non_null(report: DataFrame, key: str) -> GroupedData:
    return report.filter(col(key).isNotNull()).groupBy(key)


def _sales_and_profit_totals() -> list[Column]:
    return [
        coalesce(F.sum("sales"), lit(0.0)).alias("total_sales"),
        coalesce(F.sum("profit_per_order"), lit(0.0)).alias("total_profit"),
    ]


def _order_count() -> Column:
    return count("order_item_quantity").alias("order_count")


def _on_time_rate() -> Column:
    return try_divide(col("total_orders") - col("delayed"), "total_orders")
