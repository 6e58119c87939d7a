import datetime

import pytest

from cargolens.errors import MissingDataError
from cargolens.operators import cleaning
from cargolens.plans import staging
from cargolens.schemas import CLEANED_SHIPMENTS
from tests.builders import (
    NAN,
    WIDE_ROW_BYTES,
    collect_by_key,
    make_raw_table,
    make_shipment,
    make_wide_shipments,
)
from tests.shuffles import measure_shuffle_bytes


@pytest.fixture(scope="module")
def raw(spark):
    """Raw shipments covering every cleaning rule. The profit quartiles are Q1 = 10 and Q3 = 30."""
    return make_raw_table(
        spark,
        [
            make_shipment(1, customer_id=10.2, payment_type="debit", label=1.0),
            make_shipment(2, order_id=1.9, customer_id=10.7),
            make_shipment(3, order_date=None),
            make_shipment(4, order_id=3.0),
            make_shipment(
                5,
                order_date="2022-03-04 18:00:00",
                shipping_date="2022-03-04 06:00:00",
                profit_per_order=20.0,
                payment_type="CRYPTO",
                order_state=None,
                label=-1.0,
            ),
            make_shipment(6, sales=30.0, profit_per_order=30.0),
            make_shipment(7, order_date="2022-03-05", profit_per_order=20.0),
            make_shipment(8, order_date="junk", profit_per_order=20.0),
            make_shipment(9, profit_per_order=NAN),
            make_shipment(
                10, customer_id=12345678.9, sales=500.0, profit_per_order=230.0
            ),
            make_shipment(11, sales=500.0, profit_per_order=231.0),
            make_shipment(12, customer_id=None, profit_per_order=-500.0, label=0.5),
            make_shipment(13, profit_per_order=-5000.0),
        ],
    )


def test_profit_bounds_are_wider_on_the_lower_side(raw):
    bounds = cleaning.compute_profit_bounds(raw)
    assert (bounds.q1, bounds.q3, bounds.lower_bound, bounds.upper_bound) == (
        10,
        30,
        -1990,
        230,
    )


def test_cleaning_keeps_valid_rows_and_derives_columns(raw):
    cleaned = cleaning.clean_shipments(raw)
    assert cleaned.schema.simpleString() == CLEANED_SHIPMENTS.simpleString()
    columns = ("customer_id", "payment_type", "delivery_status_binary", "delivery_time")
    assert collect_by_key(cleaned, "row_id", *columns, "weather_join_key") == {
        1: ("10", "DEBIT", 1, 3, "2022-03-04_Birch"),
        5: ("10", None, -1, 0, None),
        10: ("12345678", "CASH", 0, 3, "2022-03-04_Birch"),
        12: (None, "CASH", None, 3, "2022-03-04_Birch"),
    }
    assert cleaned.first().shipping_date_parsed == datetime.date(2022, 3, 4)


def test_rejected_rows_report_first_failed_rule(raw):
    rejected = cleaning.get_rejected_shipments(raw, cleaning.compute_profit_bounds(raw))
    assert collect_by_key(rejected, "row_id", "reason", "first_row_id") == {
        2: ("duplicate", 1),
        3: ("missing_required", None),
        4: ("duplicate", 3),
        6: ("bad_margin", None),
        7: ("shipped_before_order", None),
        8: ("unparsed_date", None),
        9: ("missing_profit", None),
        11: ("profit_outlier", None),
        13: ("profit_outlier", None),
    }
    assert collect_by_key(rejected, "row_id", "order_id")[2] == 1.9


def test_finding_rejected_rows_does_not_shuffle_valid_rows(spark, as_if_large):
    overrides = {"order_id": "double(id % 1999)", "sales": "if(id = 7, NULL, 100D)"}
    raw = make_wide_shipments(
        spark, range(2000), customer_id="double(NULL)", **overrides
    )
    rejected = cleaning.get_rejected_shipments(raw, cleaning.ProfitBounds(0.0, 20.0))
    assert measure_shuffle_bytes(spark, rejected.collect) < 0.2 * 2000 * WIDE_ROW_BYTES
    assert collect_by_key(rejected, "row_id", "reason", "first_row_id") == {
        7: ("missing_required", None),
        1999: ("duplicate", 0),
    }


def test_clean_job_reports_removed_row_counts_per_rule(workspace, raw):
    staging.clean(workspace, raw)
    assert workspace.staging.read("cleaned").count() == 4
    assert workspace.cleaned.current().notes["removed"] == {
        "duplicate": 2,
        "missing_required": 1,
        "missing_profit": 1,
        "profit_outlier": 2,
        "bad_margin": 1,
        "unparsed_date": 1,
        "shipped_before_order": 1,
    }


def test_clean_job_fails_on_empty_input(spark, workspace):
    with pytest.raises(MissingDataError, match="empty"):
        staging.clean(workspace, make_raw_table(spark, []))
    assert workspace.cleaned.latest() is None


def test_empty_profit_population_yields_null_bounds_and_empty_output(spark, workspace):
    raw = make_raw_table(
        spark, [make_shipment(1, profit_per_order=None), make_shipment(2, order_id=1.0)]
    )
    population = cleaning.get_profit_population(raw)
    for bounds in (
        cleaning.compute_exact_bounds(population),
        cleaning.compute_approx_bounds(population),
    ):
        report = cleaning.build_profit_bounds_report(population, bounds).first()
        assert tuple(report) == (0, None, None, None, None, 0, 0, 0, 0)
    assert staging.clean(workspace, raw).isEmpty()
