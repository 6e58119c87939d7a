"""Tests on small datasets with hand-computed expected values."""

import datetime

import pytest

from cargolens import schemas
from cargolens.operators import (
    cleaning,
    delays,
    dimensions,
    features,
    ingestion,
    quality,
    reporting,
    sampling,
    weather,
)
from cargolens.operators.star import VirtualStar
from cargolens.session import create_small_dataframe
from cargolens.sources.scratch import materialize
from cargolens.streaming import monitoring
from cargolens.streaming.replay import replay
from tests.builders import (
    collect_by_key,
    format_csv_line,
    make_dataframe,
    make_raw_table,
    make_recorded_weather,
    make_request,
    make_response,
    make_shipment,
    make_weather_body,
)
from tests.comparison import assert_same_rows

FENCES = cleaning.ProfitBounds(0.0, 20.0)
STANDARD = "Standard Class"
SECOND = "Second Class"

_COLUMNS = {
    "shipping_date": ["2021-01-01", "2021-01-03", "2021-01-09", "2021-11-30"],
    "customer_id": [1.0, 1.0, 2.0, 3.0],
    "customer_segment": ["Home", "Ignored", "Trade", "Office"],
    "market": ["North", "North", "North", "South"],
    "shipping_mode": [STANDARD, STANDARD, STANDARD, SECOND],
    "order_city": ["Alder", "Alder", "Cedar", "Alder"],
    "product_card_id": [7.0, 7.0, 6.0, 5.0],
    "product_name": ["Rake", "Ignored", "Hoe", "Saw"],
    "department_name": ["Tools"] * 4,
    "category_id": [3.9, 4.0, None, 2.0],
    "latitude": [1.0, 1.0000004, 3.0, 4.0],
    "sales": [100.0, 200.0, 300.0, 400.0],
    "profit_per_order": [10.0, 20.0, -30.0, 40.0],
    "order_item_quantity": [2.0, 0.0, 4.0, 5.0],
    "label": [1.0, -1.0, 1.0, None],
}
SHIPMENTS = [
    make_shipment(row_id, order_date="2020-12-31", **dict(zip(_COLUMNS, values)))
    for row_id, values in enumerate(zip(*_COLUMNS.values()), start=1)
]
RESPONSES = [
    make_response(1, body=make_weather_body(30, 40, "Clear")),
    make_response(2, latitude=3.0, body=make_weather_body(10, None, "Snow")),
]


@pytest.fixture(scope="module")
def enriched(spark):
    cleaned = cleaning.clean_shipments(make_raw_table(spark, SHIPMENTS), FENCES)
    return materialize(
        weather.add_weather(
            cleaned, make_recorded_weather(spark, RESPONSES).first_answers()
        )
    )


@pytest.fixture(scope="module")
def report(enriched):
    return materialize(reporting.build_reporting_table(VirtualStar(enriched)))


def test_time_dimension_uses_iso_week_53_at_year_boundary(enriched):
    time_dim = dimensions.build_time_dimension(enriched)
    assert collect_by_key(
        time_dim, "date_key", "year", "month", "quarter", "week", "day"
    ) == {
        20201231: (2020, 12, 4, 53, 31),
        20210101: (2021, 1, 1, 53, 1),
        20210103: (2021, 1, 1, 53, 3),
        20210109: (2021, 1, 1, 1, 9),
        20211130: (2021, 11, 4, 48, 30),
    }


def test_products_lanes_and_coordinates_use_first_occurrence(enriched):
    products = dimensions.PRODUCT.build(enriched)
    assert collect_by_key(
        products, "product_key", "product_card_id", "product_name", "category_id"
    ) == {
        1: ("7", "Rake", "3"),
        2: ("6", "Hoe", None),
        3: ("5", "Saw", "2"),
    }
    lanes = dimensions.SHIPPING.build(enriched)
    assert collect_by_key(
        lanes, "shipping_key", "shipping_mode", "order_city", "latitude"
    ) == {
        1: (STANDARD, "Alder", 1.0),
        2: (STANDARD, "Cedar", 3.0),
        3: (SECOND, "Alder", 4.0),
    }
    batches = weather.assign_lookup_batches(
        weather.get_distinct_coordinates(enriched), size=2
    )
    expected = {1.0: (2, 1, 1), 3.0: (1, 3, 1), 4.0: (1, 4, 2)}
    assert (
        collect_by_key(batches, "latitude", "shipments", "first_row_id", "batch")
        == expected
    )


def test_report_summaries_with_tied_segment_volumes(report):
    assert_same_rows(
        reporting.segment_summary(report),
        [("Home", 300.0, 30.0, 2, 0.5, 1), ("Office", 400.0, 40.0, 1, 0.25, 2)]
        + [("Trade", 300.0, -30.0, 1, 0.25, 3)],
    )
    assert_same_rows(
        reporting.summarize_by_shipping_mode(report),
        [(STANDARD, 200.0, 0.0, 3, 100.0), (SECOND, 400.0, 40.0, 1, 80.0)],
    )
    assert_same_rows(
        reporting.compute_monthly_trend(report),
        [("2021-01", 600.0, 0.0, 2 / 3, 3), ("2021-11", 400.0, 40.0, 0.0, 1)],
    )
    assert_same_rows(
        reporting.compute_summary_statistics(report, ["sales"]),
        [("sales", 4, 250.0, (50_000 / 3) ** 0.5, 100.0, 175.0, 250.0, 325.0, 400.0)],
    )
    date_range = datetime.date(2021, 1, 1), datetime.date(2021, 11, 30)
    filter_values = ["North", "South"], [SECOND, STANDARD]
    assert reporting.get_filter_options(report).first() == (*filter_values, *date_range)


def test_kpi_cube_counts_distinct_customers(report):
    cells = {row[:3]: row[3:] for row in reporting.kpi_cube(report).collect()}
    assert len(cells) == 15
    assert cells[None, None, None] == (4, 1000, 40, 2, 0.5, 3)
    assert cells["North", None, "2021-01"] == (3, 600, 0, 2, 1 / 3, 2)
    assert cells[None, SECOND, None] == (1, 400, 40, 0, 1, 1)


def test_delay_analyses(enriched):
    assert_same_rows(
        delays.worst_lanes(enriched, min_known=1),
        [
            (STANDARD, 1, "Cedar", "Birch", 1, 1, 1.0),
            (STANDARD, 2, "Alder", "Birch", 2, 1, 0.5),
        ],
    )
    # Rake and Hoe tie at 300 in sales; Rake ranks higher because it appears first.
    assert_same_rows(
        delays.top_products(enriched, top=2),
        [
            ("Tools", 1, "5", "Saw", 1, 0, 400.0, 40.0),
            ("Tools", 2, "7", "Rake", 2, 1, 300.0, 30.0),
        ],
    )
    profiles = collect_by_key(delays.customer_profiles(enriched), "customer_id")
    date_range = datetime.date(2021, 1, 1), datetime.date(2021, 1, 3)
    assert (
        profiles["1"] == ("1", 2, 2, 300, *date_range, 0.5, 2)
        and profiles["3"].delay_rate is None
    )
    assert_same_rows(
        delays.delivery_times(enriched.filter("market = 'North'")),
        [(STANDARD, 2021, 1, 3, 2, 13 / 3, 3.0, 7.8, 8.88, 9)],
    )


def test_temperature_band_thresholds_are_inclusive(spark, enriched):
    assert_same_rows(
        delays.weather_delays(VirtualStar(enriched)),
        [("Clear", "hot", 2, 2, 1, 0.5, 2.0), ("Snow", "cold", 1, 1, 1, 1.0, 9.0)]
        + [(None, "unknown", 1, 0, 0, None, 334.0)],
    )
    weather_results = make_recorded_weather(spark, RESPONSES).look_up(
        weather.get_distinct_coordinates(enriched)
    )
    assert_same_rows(
        weather.compute_weather_coverage(
            weather.count_shipments_by_location(enriched), weather_results
        ),
        [("North", "complete", 2, 1, 2 / 3), ("North", "partial", 1, 1, 1 / 3)]
        + [("South", "no_response", 1, 1, 1.0)],
    )


def test_features_handle_zero_quantity_and_weekends(enriched):
    extract = materialize(features.build_modelling_extract(VirtualStar(enriched)))
    ratio_columns = ("sales_per_quantity", "profit_per_quantity")
    assert collect_by_key(extract, "row_id", *ratio_columns, "is_peak_month") == {
        1: (50, 5, 0),
        2: (None, None, 0),
        3: (75, -7.5, 0),
        4: (80, 8, 1),
    }
    expected = {
        "row_id": [1, 2, 3],
        "is_delayed": [1, 0, 1],
        "order_day": [1, 3, 9],
        "is_weekend": [0, 1, 1],
        "sales_per_quantity": [50, 0, 75],
        "total_value": [100, 0, 200],
        "effective_discount": [0.2, 0, 0.4],
        "price_ratio_vs_total": [0.5, 0, 0.25],
        "market_delayed_rate": [2 / 3] * 3,
        "humidity": [40, 40, 0],
        "is_hot": [1, 1, 0],
        "is_cold": [0, 0, 1],
    }
    actual = (
        features.build_modelling_features(extract).select(*expected).orderBy("row_id")
    )
    assert actual.toArrow().to_pydict() == expected


def test_model_inputs_and_class_balance(spark, enriched):
    matrix = features.feature_matrix(features.add_shipment_features(enriched))
    rows = collect_by_key(matrix, "row_id", *features.MODEL_FEATURES)
    assert rows[1] == pytest.approx(
        (1, 10, 5, 0, 1, 0.2, 0, 0.1, 1, 100, 1.999996, 1.99980002)
    )
    assert rows[2] == pytest.approx((1, 20, 0, 0, 3, 0, 0, 0.1, 1, 200, 2_000_000, 0))
    assert_same_rows(
        sampling.compute_class_balance(matrix),
        [(0, 1, 100 / 3, 1.0), (1, 2, 200 / 3, 0.5)],
    )

    requests = make_dataframe(
        spark, schemas.SCORING_REQUESTS, [make_request(1, shipping_mode=SECOND)]
    )
    inputs = (
        features.add_request_features(requests).select(*features.MODEL_FEATURES).first()
    )
    expected = (
        0,
        20,
        3.999992,
        0.099999995,
        1,
        0.5,
        1,
        0.1,
        1,
        200,
        4.9999975,
        4.99950005,
    )
    assert tuple(inputs) == pytest.approx(expected)


def test_quality_check_passes_at_exact_threshold(spark):
    rows = [make_shipment(row_id) for row_id in range(100)]
    invalid_values = {
        "order_date": [""] * 5,
        "order_id": [None] * 6,
        "payment_type": ["gold"] * 2,
    }
    invalid_values["sales"] = [10.0] * 3 + [None] * 40
    for name, values in invalid_values.items():
        for row, value in zip(rows, values):
            row[name] = value
    results = collect_by_key(
        quality.run_raw_checks(make_raw_table(spark, rows)), "item"
    )
    assert results["order_date"] == ("completeness", "order_date", 100, 95, 0.95, True)
    assert results["order_id"][2:] == (100, 94, 0.94, False)
    assert results["payment_type"] == ("validity", "payment_type", 100, 98, 0.98, True)
    assert results["margin"][2:] == (60, 57, 0.95, False)
    assert results["date_order"][2:] == (95, 95, 1, True)


def test_cleaning_audit_accounts_for_every_row(spark):
    rows = [
        make_shipment(1, payment_type="cash"),
        make_shipment(2, order_id=1.5),
        make_shipment(3, sales=None),
        make_shipment(4, sales=999.0, profit_per_order=220.5),
        make_shipment(5, sales=999.0, profit_per_order=220.0),
        make_shipment(6, order_date="junk"),
        make_shipment(7, shipping_date="2022-02-28", payment_type="GOLD"),
    ]
    audit = cleaning.build_cleaning_audit(make_raw_table(spark, rows), FENCES).first()
    assert audit == (7, 1, 1, 1, 3, 4, 1, 2, 3, 1, 2)


def test_values_just_beyond_column_limits_are_flagged(spark):
    rows = [
        make_shipment(1, market="é" * 50, order_item_discount_rate=9.99),
        make_shipment(
            2, market="é" * 51, order_item_discount_rate=-10.0, payment_type=None
        ),
    ]
    assert_same_rows(
        quality.find_limit_violations(make_raw_table(spark, rows)),
        [(2, "market", "too_long"), (2, "order_item_discount_rate", "too_large")]
        + [(2, "payment_type", "missing")],
    )


def test_export_rejection_reasons_and_quality_metrics(spark, workspace):
    # These three lines are intentionally malformed.
    reasons_by_line = {
        '"open': "bad_quote",
        "," * 41: "too_many_fields",
        "a,two": "text_in_number_field",
    }
    rows = [make_shipment(1)] * 18 + [
        make_shipment(2, sales=None),
        make_shipment(3, payment_type="GOLD"),
    ]
    csv_lines = [ingestion.HEADER, "", *reasons_by_line, *map(format_csv_line, rows)]
    numbered_lines = [(index, "a.csv", text) for index, text in enumerate(csv_lines)]
    lines = create_small_dataframe(spark, numbered_lines, schemas.EXPORT_LINES)
    assert (
        collect_by_key(ingestion.explain_rejections(lines), "line_text", "fault")
        == reasons_by_line
    )
    metrics = monitoring.monitor_export_quality(
        workspace, replay(lines, batches=1)
    ).catch_up()
    assert_same_rows(metrics, [("a.csv", 20, 3, 19, 18, 0.95, 18 / 19, True, False)])
