"""Tests for streaming jobs across restarts, crashes and late-arriving data."""

import datetime
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from cargolens import schemas
from cargolens.operators import cleaning
from cargolens.plans.warehouse import read_star
from cargolens.sources import exports
from cargolens.sources.keyed_tables import KeyedTable
from cargolens.streaming import monitoring, staging
from cargolens.streaming.jobs import build_upsert_job
from cargolens.streaming.replay import replay
from cargolens.streaming.warehouse import load_star
from tests.builders import (
    WIDE_ROW_BYTES,
    collect_by_key,
    make_dataframe,
    parse_utc_timestamp,
    make_recorded_weather,
    make_response,
    make_shipment,
    make_weather_body,
    make_wide_shipments,
    write_export,
)
from tests.comparison import assert_same_rows
from tests.shuffles import measure_shuffle_bytes


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a source directory and returns a new stream on it."""

    def append_and_stream(schema, *rows):
        source_dir = str(tmp_path / "source")
        make_dataframe(spark, schema, rows).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        return spark.readStream.schema(schema).parquet(source_dir)

    return append_and_stream


def test_replay_emits_all_rows_in_multiple_batches(spark, workspace):
    table = KeyedTable(workspace.dataset("numbers"), ["id"])
    assert_same_rows(
        build_upsert_job(replay(spark.range(500)), table).catch_up(), spark.range(500)
    )
    assert table.dataset.current().number == 3


def test_empty_stream_produces_empty_table(spark, workspace):
    empty_stream = replay(make_dataframe(spark, schemas.EXPORT_LINES, []))
    assert (
        monitoring.monitor_export_quality(workspace, empty_stream).catch_up().isEmpty()
    )
    assert staging.ingest_exports(workspace, empty_stream).catch_up().isEmpty()


def test_exports_are_ingested_exactly_once_across_restarts(spark, workspace, tmp_path):
    def ingest(file_name, lines):
        stream = exports.stream_lines(
            spark, write_export(tmp_path / "in", file_name, lines)
        )
        return (
            staging.ingest_exports(workspace, stream)
            .catch_up()
            .select("file_name", "order_id")
        )

    # The unclosed quote is deliberate.
    ingest("b.csv", [make_shipment(1), make_shipment(1), '"broken'])
    ingested_df = ingest("a.csv", [make_shipment(2)])
    assert_same_rows(ingested_df, [("b.csv", 1.0), ("b.csv", 1.0), ("a.csv", 2.0)])
    assert_same_rows(
        staging.read_rejected_export_lines(workspace), [("b.csv", '"broken')]
    )


def test_late_export_with_month_old_mtime_is_ingested_exactly_once(
    spark, workspace, tmp_path
):
    def ingest():
        stream = exports.stream_lines(spark, str(tmp_path / "in"))
        return staging.ingest_exports(workspace, stream).catch_up()

    write_export(tmp_path / "in", "b.csv", [make_shipment(2)])
    ingest()
    for file_name, order_id in (("a.csv", 1), ("c.csv", 3)):
        write_export(tmp_path / "in", file_name, [make_shipment(order_id)])
    last_month = time.time() - 31 * 86_400
    os.utime(tmp_path / "in" / "a.csv", (last_month, last_month))
    for _ in range(2):
        assert collect_by_key(ingest(), "file_name", "order_id") == {
            "a.csv": 1,
            "b.csv": 2,
            "c.csv": 3,
        }


@pytest.mark.parametrize("merged_before_crash", [False, True])
def test_crash_before_or_after_upsert_does_not_lose_or_duplicate_rows(
    workspace, deliver, monkeypatch, merged_before_crash
):
    def process_rows(*rows):
        stream = deliver(schemas.RAW_SHIPMENTS, *rows)
        return staging.first_order_lines(workspace, stream).catch_up()

    def failing_upsert(table, changes, original_upsert=KeyedTable.upsert):
        if merged_before_crash:
            original_upsert(table, changes)
        raise OSError("crashed")

    process_rows(make_shipment(5, order_id=1.0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        process_rows(make_shipment(2, order_id=1.5, sales=7.0), make_shipment(3))
    order_lines = collect_by_key(
        process_rows(make_shipment(9, order_id=1.0)),
        "order_id",
        "row_id",
        "sales",
        "copies",
    )
    assert order_lines == {"1": (2, 7.0, 3), "3": (3, 100.0, 1)}


def test_late_row_with_lower_row_id_replaces_or_deletes_stored_row(
    spark, workspace, deliver
):
    profit_bounds = cleaning.ProfitBounds(0.0, 20.0)
    service = make_recorded_weather(spark, [make_response(1)])

    def process_rows(*rows):
        stream = deliver(schemas.RAW_SHIPMENTS, *rows)
        enriched_df = staging.clean_and_enrich(
            workspace, stream, profit_bounds, service
        ).catch_up()
        return collect_by_key(enriched_df, "order_id", "row_id")

    assert process_rows(
        make_shipment(10), make_shipment(20), make_shipment(30, sales=None)
    ) == {"10": 10, "20": 20}
    late_rows = [
        make_shipment(1, order_id=10.0),
        make_shipment(2, order_id=20.0, sales=None),
    ]
    assert process_rows(*late_rows, make_shipment(31, order_id=30.0)) == {"10": 1}
    assert process_rows(
        make_shipment(3, order_id=30.0), make_shipment(4, order_id=20.0)
    ) == {"10": 1, "30": 3}


def test_streaming_load_preserves_surrogate_keys_after_crash_and_late_rows(
    spark, workspace, deliver, monkeypatch
):
    def process_rows(*rows):
        stream = deliver(schemas.RAW_SHIPMENTS, *rows)
        profit_bounds = cleaning.ProfitBounds(0.0, 20.0)
        load_star(
            workspace,
            stream,
            profit_bounds,
            make_recorded_weather(spark, [make_response(1)]),
        ).catch_up()

    def failing_upsert(*_):
        raise OSError("crashed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        process_rows(
            make_shipment(10, order_region="Coast"),
            make_shipment(20, order_region="Hills", shipping_date="2022-04-01"),
            make_shipment(30, market="South", order_region="Plain"),
        )
    late_rows = [
        make_shipment(1, order_id=10.0, sales=None),
        make_shipment(2, market="West"),
    ]
    process_rows(
        *late_rows, make_shipment(3, market="South"), make_shipment(40, order_id=20.0)
    )

    expected = {
        2: (3, None, 20),
        3: (2, None, 20),
        20: (1, "Hills", 20),
        30: (2, None, 20),
    }
    for dataset in (workspace.warehouse, workspace.backup("warehouse")):
        fact_df = read_star(dataset).facts("order_region", "temp")
        assert (
            collect_by_key(fact_df, "row_id", "market_key", "order_region", "temp")
            == expected
        )
    assert (
        collect_by_key(workspace.dw.read("ml_view"), "row_id").keys() == expected.keys()
    )
    assert workspace.warehouse.current().number == 2


def test_detecting_new_rows_does_not_reshuffle_batch(spark, workspace):
    stream = replay(make_wide_shipments(spark, range(2000)), 1)
    profit_bounds = cleaning.ProfitBounds(0.0, 20.0)
    job = load_star(
        workspace,
        stream,
        profit_bounds,
        make_recorded_weather(spark, [make_response(1)]),
    )
    # Expect one shuffle each to deduplicate, write order lines and partition facts by month.
    assert measure_shuffle_bytes(spark, job.catch_up) < 3.8 * 2000 * WIDE_ROW_BYTES
    assert job.read().count() == 2000


def test_older_reading_does_not_overwrite_newer_cache_entry(spark, workspace, deliver):
    cache_entries = [
        {"latitude": latitude, "longitude": 2.0, "temp": 0.0} for latitude in (1.0, 5.0)
    ]
    staging.seed_weather_cache(
        workspace, make_dataframe(spark, schemas.WEATHER_CACHE, cache_entries)
    )
    responses = [
        make_response(
            1,
            requested_at=parse_utc_timestamp("2022-03-02"),
            body=make_weather_body(temp=7),
        ),
        make_response(2, requested_at=parse_utc_timestamp("2022-03-01")),
        make_response(
            3,
            requested_at=parse_utc_timestamp("2022-03-03"),
            body=make_weather_body(temp=None),
        ),
    ]
    for response in responses:
        stream = deliver(schemas.WEATHER_RESPONSES, response)
        cache_df = staging.update_weather_cache(workspace, stream).catch_up()
        assert collect_by_key(cache_df, "latitude", "response_id", "temp") == {
            1.0: (1, 7.0),
            5.0: (None, 0.0),
        }


def test_predictions_are_deduplicated_regardless_of_lateness(workspace, deliver):
    def make_prediction(prediction_id, scored_at, score):
        row = {
            "prediction_id": prediction_id,
            "scored_at": parse_utc_timestamp(scored_at),
            "score": score,
        }
        return row | {"model_version": "v1", "label": 1}

    def process_rows(*rows):
        stream = deliver(schemas.PREDICTION_LOG, *rows)
        return monitoring.monitor_model_accuracy(workspace, stream).catch_up()

    process_rows(
        make_prediction(1, "2024-01-01 23:59", 0.9),
        make_prediction(2, "2025-01-01", None),
    )
    daily_metrics_df = process_rows(
        make_prediction(1, "2024-01-01 23:59", 0.9),
        make_prediction(3, "2024-01-01", 0.1),
    )
    assert collect_by_key(
        daily_metrics_df, "day", "predictions", "usable", "accuracy"
    ) == {
        datetime.date(2024, 1, 1): (2, 2, 0.5),
        datetime.date(2025, 1, 1): (1, 0, None),
    }


def test_running_job_updates_kpis_after_each_batch(workspace, deliver):
    row = {
        "market": "North",
        "shipping_mode": "Air",
        "sales": 5.0,
        "delivery_status_binary": 1,
    }
    job = monitoring.monitor_daily_kpis(
        workspace, deliver(schemas.CLEANED_SHIPMENTS, row)
    )
    query = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_by_key(job.read(), "market", "total_sales", "on_time_rate") == {
            "North": (5.0, 0.0)
        }
        deliver(schemas.CLEANED_SHIPMENTS, row | {"delivery_status_binary": None})
        query.processAllAvailable()
        assert collect_by_key(job.read(), "market", "total_sales", "on_time_rate") == {
            "North": (10.0, 0.5)
        }
    finally:
        query.stop()
