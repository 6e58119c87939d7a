import datetime
import math

import numpy as np
import pytest

from cargolens.errors import MissingDataError
from cargolens.operators import cleaning, delays, reporting, weather
from cargolens.operators.reporting import DashboardFilters
from cargolens.operators.star import VirtualStar
from cargolens.plans import dashboard, warehouse
from cargolens.queries import inputs
from cargolens.queries.staging import approx_profit_fences
from cargolens.queries.warehouse import approx_dimension_sizes
from cargolens.schemas import DOUBLE, build_schema
from cargolens.session import create_small_dataframe
from tests.builders import collect_by_key, make_raw_table, make_shipment
from tests.comparison import physical_plan

FENCES = cleaning.ProfitBounds(0.0, 20.0)
SHIPMENTS = [
    make_shipment(1, label=1.0),
    make_shipment(2, label=-1.0, shipping_date="2022-03-31", order_item_quantity=None),
    make_shipment(3, label=None, shipping_date="2022-04-01", market="South"),
    make_shipment(4, label=2.0, shipping_mode="Same Day"),
    make_shipment(5, label=1.0, market=None),
]


def cleaned(spark, rows):
    return cleaning.clean_shipments(make_raw_table(spark, rows), FENCES)


def collect_delivery_kpis(metrics_df):
    return collect_by_key(
        metrics_df.filter("panel = 'delivery_kpis'"), "metric", "value"
    )


def assert_near_quantile(estimate, values, p):
    sorted_values, size = sorted(values), len(values)
    low = math.floor((p - 0.001) * size - 1)
    high = math.ceil((p + 0.001) * size)
    assert sorted_values[max(low, 0)] <= estimate <= sorted_values[min(high, size - 1)]


@pytest.fixture(scope="module")
def loaded(spark):
    return inputs.create_loaded_workspace(
        weather.add_null_weather(cleaned(spark, SHIPMENTS))
    )


def test_dashboard_and_model_use_different_delay_definitions(spark, loaded):
    report_df = reporting.apply_default_filters(dashboard.read_reporting_table(loaded))
    summary = collect_by_key(
        reporting.market_summary(report_df), "market", "order_count", "delay_rate"
    )
    assert summary == {"North": (2, 1.0), "South": (1, 0.0)}
    rates_df = delays.market_delay_rate(cleaned(spark, SHIPMENTS))
    model_rates = collect_by_key(rates_df, "market", "market_delayed_rate")
    assert model_rates == {"North": 1 / 3, "South": None, None: 1}


@pytest.mark.parametrize(
    ("selection", "row_ids"),
    [
        (DashboardFilters(), {1, 2, 3, 4, 5}),
        (
            DashboardFilters(
                markets=["North", "south"], shipping_modes=["Standard Class"]
            ),
            {1, 2},
        ),
        (DashboardFilters(first_day=datetime.date(2022, 3, 31)), {1, 2, 3, 4, 5}),
        (
            DashboardFilters(
                (), (), datetime.date(2022, 3, 31), datetime.date(2022, 4, 1)
            ),
            {2, 3},
        ),
    ],
)
def test_dashboard_filters_select_expected_rows(loaded, selection, row_ids):
    filtered_df = selection.apply(dashboard.read_reporting_table(loaded))
    assert set(collect_by_key(filtered_df, "row_id")) == row_ids


def test_fact_scan_uses_date_predicate_pushdown_and_column_pruning(loaded):
    day = datetime.date(2022, 3, 31)
    report_df = dashboard.read_reporting_table(loaded)
    filtered_df = DashboardFilters(first_day=day, last_day=day).apply(report_df)
    plan = physical_plan(reporting.compute_delivery_kpis(filtered_df))
    assert "GreaterThanOrEqual(date_key,20220331)" in plan
    assert "order_item_discount" not in plan


def test_dashboard_filters_apply_to_panels(loaded):
    metrics_df = dashboard.compute_dashboard_metrics(
        loaded, DashboardFilters(markets=["North"])
    )
    assert collect_delivery_kpis(metrics_df)["total_orders"] == 3
    no_match_df = dashboard.compute_dashboard_metrics(
        loaded, DashboardFilters(markets=["Nowhere"])
    )
    assert (
        collect_delivery_kpis(no_match_df)["total_sales"],
        collect_delivery_kpis(no_match_df)["on_time_rate"],
    ) == (0, None)


def test_panels_with_missing_dimension_are_skipped(loaded, workspace, caplog):
    draft = workspace.warehouse.rebuild()
    for name in ("fact_shipments", "dim_shipping"):
        draft.write(name, loaded.warehouse.read(name))
    draft.publish()

    metrics_df = dashboard.compute_dashboard_metrics(workspace)
    skipped = set(dashboard.PANELS) - {row.panel for row in metrics_df.collect()}
    assert skipped == {"market_summary", "segment_summary"}
    assert collect_delivery_kpis(metrics_df)["total_orders"] == 5
    assert (
        "dim_market is missing" in caplog.text
        and "skipping market_summary" in caplog.text
    )


def test_dashboard_raises_on_missing_or_empty_fact_table(workspace):
    with pytest.raises(MissingDataError):
        dashboard.compute_dashboard_metrics(workspace)
    warehouse.reset(workspace)
    with pytest.raises(MissingDataError, match="empty"):
        dashboard.compute_dashboard_metrics(workspace)


def test_reports_handle_empty_input(spark):
    report_df = reporting.build_reporting_table(VirtualStar(cleaned(spark, [])))
    assert tuple(reporting.get_filter_options(report_df).first()) == (
        [],
        [],
        None,
        None,
    )
    assert tuple(reporting.compute_delivery_kpis(report_df).first()) == (
        0,
        0,
        0,
        0,
        None,
    )
    assert {
        row[1:] for row in reporting.compute_summary_statistics(report_df).collect()
    } == {(0, *[None] * 7)}
    assert reporting.compute_histogram(report_df, ["sales"]).isEmpty()
    assert reporting.kpi_cube(report_df).isEmpty()


def test_histogram_matches_numpy_at_bin_edges(spark):
    spread = [0.1 * step for step in range(3, 64)]
    rows = [(value, 7.0, None) for value in spread]
    df = create_small_dataframe(
        spark, rows, build_schema(spread=DOUBLE, constant=DOUBLE, absent=DOUBLE)
    )
    bins = reporting.compute_histogram(df, df.columns).orderBy("bin").collect()
    assert len(bins) == 40
    for measure, values in {"spread": spread, "constant": [7.0] * len(spread)}.items():
        frequencies, edges = np.histogram(values, bins=20)
        assert [
            b.frequency for b in bins if b.measure == measure
        ] == frequencies.tolist()
        assert [b.left_edge for b in bins if b.measure == measure] == edges[
            :-1
        ].tolist()
