"""Compute the delivery dashboard metrics from the stored warehouse."""

import logging
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cargolens.errors import MissingDataError
from cargolens.operators import reporting
from cargolens.operators.dimensions import CUSTOMER, MARKET, SHIPPING
from cargolens.operators.reporting import (
    SUMMARY_MEASURES,
    REPORT_ATTRIBUTES,
    DashboardFilters,
)
from cargolens.operators.star import FACT_TABLE
from cargolens.plans.warehouse import read_star
from cargolens.plans.workspace import Workspace
from cargolens.sources.scratch import materialize

log = logging.getLogger(__name__)


class Panel(NamedTuple):
    """A dashboard panel: its report function, row label column and required attribute."""

    compute: Callable[[DataFrame], DataFrame]
    item: str | None = None
    needs: str | None = None


PANELS = {
    "delivery_kpis": Panel(reporting.compute_delivery_kpis),
    "segment_summary": Panel(
        reporting.segment_summary, "customer_segment", "customer_segment"
    ),
    "summary_statistics": Panel(reporting.compute_summary_statistics, "measure"),
    "market_summary": Panel(reporting.market_summary, "market", "market"),
    "shipping_summary": Panel(
        reporting.summarize_by_shipping_mode, "shipping_mode", "shipping_mode"
    ),
    "monthly_trend": Panel(reporting.compute_monthly_trend, "month"),
}


def read_reporting_table(
    workspace: Workspace, filters: DashboardFilters = DashboardFilters()
) -> DataFrame:
    """Read filtered rows from the stored star schema, omitting attributes of missing dimensions."""
    dimensions = [MARKET.name, SHIPPING.name, CUSTOMER.name]
    star = read_star(
        workspace.warehouse, dimensions, optional=True, date_keys=filters.date_keys
    )
    attributes = list(filter(star.offers, REPORT_ATTRIBUTES))
    return filters.apply(reporting.build_reporting_table(star, attributes))


def compute_dashboard_metrics(
    workspace: Workspace, filters: DashboardFilters = DashboardFilters()
) -> DataFrame:
    """Return all dashboard metrics in long format: `panel`, `item`, `metric` and `value`.

    The fact table is filtered and joined once, and all panels read that column-pruned result.
    """
    if workspace.warehouse.read(FACT_TABLE).isEmpty():
        raise MissingDataError("the fact table is empty")
    filtered_df = reporting.apply_default_filters(
        read_reporting_table(workspace, filters)
    )
    report_cols = (
        *REPORT_ATTRIBUTES,
        *SUMMARY_MEASURES,
        "delivery_status_binary",
        "order_date",
    )
    report_df = materialize(
        filtered_df.select(
            *[name for name in report_cols if name in filtered_df.columns]
        )
    )

    metric_dfs = []
    for name, panel in PANELS.items():
        if panel.needs and panel.needs not in report_df.columns:
            log.warning("skipping %s, because %s is not available", name, panel.needs)
        else:
            metric_dfs.append(
                _unpivot_metrics(name, panel.compute(report_df), panel.item)
            )
    return reduce(DataFrame.unionByName, metric_dfs)


def publish_kpi_cube(workspace: Workspace, report_df: DataFrame) -> DataFrame:
    """Publish pre-aggregated KPIs for every filter combination, to avoid fact table scans."""
    cube_df = reporting.kpi_cube(reporting.apply_default_filters(report_df))
    return workspace.kpi_cube.store("kpi_cube", cube_df)


def _unpivot_metrics(panel_name: str, df: DataFrame, item_col: str | None) -> DataFrame:
    metric_cols = [name for name in df.columns if name != item_col]
    return df.select(
        lit(panel_name).alias("panel"),
        (col(item_col) if item_col else lit("all")).alias("item"),
        *[col(name).cast("double") for name in metric_cols],
    ).unpivot(["panel", "item"], metric_cols, "metric", "value")
