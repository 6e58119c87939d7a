"""Tests for the daily refresh pipeline and the training dataset it produces."""

import csv
import itertools
from os.path import getsize
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, format_string, when

from cargolens.errors import MissingDataError
from cargolens.functions.sql_text import with_columns
from cargolens.operators import cleaning, weather
from cargolens.operators.features import NUMERIC_FEATURES
from cargolens.plans import audit, dataset, drills, refresh, runs, warehouse
from cargolens.sources.scratch import materialize
from cargolens.sources.weather_service import WeatherService
from tests.builders import (
    collect_by_key,
    make_raw_table,
    make_recorded_weather,
    make_shipment,
    write_export,
)
from tests.comparison import assert_same_rows

MARKETS = [" ", "North", "north", ' a,"b" ', None, "é.`x`"]
EXPORT = [
    make_shipment(
        i, label=float(i < 3), sales=100.0 + i, market=MARKETS[i % len(MARKETS)]
    )
    for i in range(10)
]


class UnreachableWeather(WeatherService):
    def attempts(self, coordinates, max_attempts):
        raise ConnectionError("the weather service was asked")


def test_resumed_run_skips_completed_stages_and_matches_full_run(
    spark, workspace, tmp_path
):
    input_dir = write_export(tmp_path / "in", "a.csv", EXPORT)
    service = make_recorded_weather(spark, [])
    with pytest.raises(ConnectionError):
        refresh.run_refresh(workspace, input_dir, UnreachableWeather(), "monday")
    drills.simulate_failed_refresh(workspace, input_dir, service, "monday")
    assert workspace.warehouse.latest() is None
    assert list(Path(workspace.root).glob("warehouse/*/dim_market/*.parquet"))

    refresh.run_refresh(
        workspace, str(tmp_path / "gone"), UnreachableWeather(), "monday"
    )
    resumed_inventory = refresh.build_table_inventory(workspace)
    attempts = collect_by_key(resumed_inventory, "table_name", "written_by_run")
    tables = ("raw", "cleaned", "enriched", "fact_shipments", "ml_dataset")
    assert [attempts[table] for table in tables] == [1, 1, 2, 3, 3]

    resumed_export = dataset.read_export(workspace.training_data.current())
    refresh.run_refresh(workspace, input_dir, service, "tuesday")
    full_inventory = refresh.build_table_inventory(workspace)
    assert {row.written_by_run for row in full_inventory.collect()} == {1}
    assert_same_rows(
        full_inventory.drop("written_by_run"), resumed_inventory.drop("written_by_run")
    )
    assert_same_rows(
        dataset.read_export(workspace.training_data.current()), resumed_export
    )


def test_exported_dataset_is_balanced_and_has_named_indicator_columns(
    spark, workspace, tmp_path
):
    input_dir = write_export(
        tmp_path / "in", "a.csv", [*EXPORT, make_shipment(99, label=None)]
    )
    refresh.run_refresh(workspace, input_dir, make_recorded_weather(spark, []))
    release = workspace.training_data.current()
    assert (release.notes["unlabelled_rows"], release.notes["delayed_share"]) == (
        1,
        0.3,
    )
    assert release.read(dataset.TRAINING_TABLE).count() == 10

    part_files = list(
        Path(release.location("export").removeprefix("file:")).glob("*.csv")
    )
    assert part_files
    for part_file in part_files:
        header = next(csv.reader(part_file.read_text().splitlines()))
        assert header[4:26] == list(NUMERIC_FEATURES)
        assert header[26:] == [
            'market_ a,"b" ',
            "market_North",
            "market_north",
            "market_é.`x`",
        ]

    rows = collect_by_key(dataset.read_export(release), "dataset_row")
    assert [rows[row_number].row_id for row_number in range(1, 15)] == [
        *range(1, 11),
        *[None] * 4,
    ]
    assert [rows[row_number].indicators for row_number in (1, 2, 5)] == [
        [],
        ["market_North"],
        [],
    ]
    for row in map(rows.get, range(11, 15)):
        assert row.synthetic and row.is_delayed == 1 and 100 < row.sales < 102
        assert row.indicators in ([], ["market_North"], ["market_north"])


@pytest.mark.parametrize(
    "departments, odd_name", [(10_050, "last"), (3, "line\n1,2\tbreak")]
)
def test_export_round_trips_large_vocabulary_and_special_characters(
    spark, workspace, departments, odd_name
):
    template_df = weather.add_null_weather(
        cleaning.clean_shipments(make_raw_table(spark, [make_shipment(1)]))
    )
    names = [f"d{i:05}" for i in range(departments)] + [odd_name]
    shipments_df = with_columns(
        materialize(template_df).withColumn(
            "row_id", expr(f"explode(sequence(0L, {departments}L))")
        ),
        product_card_id="string(row_id)",
        department_name=when(col("row_id") == departments, odd_name).otherwise(
            format_string("d%05d", "row_id")
        ),
        delivery_status_binary=f"int(row_id < {max(1, departments // 2 - 5)})",
    )
    release = dataset.prepare_dataset(
        workspace, warehouse.load(workspace, materialize(shipments_df))
    )

    exported_df = dataset.read_export(release)
    indicators = [f"department_name_{name}" for name in names[1:]]
    expected = {0: []} | {i: [name] for i, name in enumerate(indicators, start=1)}
    assert (
        collect_by_key(exported_df.filter("NOT synthetic"), "row_id", "indicators")
        == expected
    )
    part_file = max(
        Path(release.location("export").removeprefix("file:")).glob("part-*"),
        key=getsize,
    )
    with part_file.open(newline="") as csv_file:
        header, record = itertools.islice(csv.reader(csv_file), 2)
    assert header[26:] == indicators and len(record) == len(header)


def test_runs_record_check_results_stage_log_and_audit_trail(spark, workspace):
    def run_load(rows):
        refresh.run_refresh(
            workspace,
            make_raw_table(spark, rows),
            make_recorded_weather(spark, []),
            last_stage="load",
        )

    run_load(
        [
            make_shipment(1, market="South"),
            make_shipment(2),
            make_shipment(3),
            make_shipment(4),
        ]
    )
    renumbered = [make_shipment(1, order_id=2.0, order_region="Coast")]
    renumbered += [make_shipment(2, order_id=1.0, market="South")]
    run_load(
        [
            *renumbered,
            make_shipment(3, market="West", sales=7e3, label=None),
            make_shipment(5, sales=None),
        ]
    )

    checks_df = runs.read_check_results(workspace)
    assert_same_rows(
        checks_df.groupBy("run", "run_passed").count(), [(1, True, 20), (2, False, 20)]
    )
    assert collect_by_key(checks_df.filter("NOT passed"), "run", "item", "share") == {
        2: ("sales", 0.75)
    }
    expected_log = [
        (run, stage, True) for run in (1, 2) for stage in refresh.STAGE_NAMES[:4]
    ]
    assert_same_rows(
        runs.read_stage_log(workspace).select("run", "stage", "succeeded"), expected_log
    )

    changed_columns = ["delivery_status_binary", "label", "market_key", "sales"]
    expected = [
        ("fact_shipments", 3, 3, "changed", changed_columns),
        ("fact_shipments", 4, None, "removed", []),
        ("dim_market", 2, 1, "changed", ["order_region"]),
        ("dim_market", None, 3, "added", []),
    ]
    for _ in range(2):
        audit_df = audit.audit_last_load(workspace)
        assert_same_rows(
            audit_df.drop("natural_key"), [(*row, 1, 2) for row in expected]
        )
    assert (
        audit_df.filter("change = 'added'").first().natural_key == '{"market":"West"}'
    )


def test_failed_stage_stops_downstream_stages(spark, workspace, tmp_path):
    with pytest.raises(MissingDataError, match="empty"):
        refresh.run_refresh(
            workspace,
            write_export(tmp_path / "in", "a.csv", []),
            make_recorded_weather(spark, []),
        )
    assert workspace.raw.latest() and not workspace.enriched.latest()
    stage_results = collect_by_key(runs.read_stage_log(workspace), "stage", "succeeded")
    assert stage_results == {"ingest": True, "clean": False}
    assert [row.run_passed for row in runs.read_check_results(workspace).collect()] == [
        False
    ] * 13


def test_unlabelled_input_loads_warehouse_but_skips_training_dataset(
    spark, workspace, tmp_path
):
    input_dir = write_export(tmp_path / "in", "a.csv", [make_shipment(1, label=None)])
    refresh.run_refresh(workspace, input_dir, make_recorded_weather(spark, []))
    assert workspace.warehouse.latest() and not workspace.training_data.latest()


def test_run_stops_after_cleaning_when_no_rows_are_valid(spark, workspace, tmp_path):
    input_dir = write_export(
        tmp_path / "in", "a.csv", [make_shipment(1, order_date="junk")]
    )
    refresh.run_refresh(workspace, input_dir, make_recorded_weather(spark, []))
    assert workspace.cleaned.latest() and not workspace.warehouse.latest()
