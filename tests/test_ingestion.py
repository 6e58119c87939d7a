import gzip
from pathlib import Path

import pytest

from cargolens.errors import MissingDataError
from cargolens.operators import ingestion
from cargolens.plans import staging
from cargolens.schemas import EXPORT_LINES
from cargolens.session import session_settings, create_small_dataframe
from cargolens.sources import exports
from cargolens.sources.csv_tables import read_csv
from tests.builders import collect_by_key, format_csv_line, make_shipment, write_export
from tests.comparison import assert_same_rows


def orders_in_load_order(raw):
    order_ids_by_row = collect_by_key(raw, "row_id", "order_id")
    assert sorted(order_ids_by_row) == list(range(1, len(order_ids_by_row) + 1))
    return [int(order_id) for _, order_id in sorted(order_ids_by_row.items())]


def test_ingest_preserves_file_order_across_input_splits(spark, workspace, tmp_path):
    # Every seventh line is intentionally malformed.
    lines = [make_shipment(i) if i % 7 else 'not"csv' for i in range(1, 601)]
    write_export(tmp_path / "in", "b.csv", lines[300:], line_end="\r\n")
    export_dir = write_export(tmp_path / "in", "a 1+%.csv", lines[:300])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        raw = staging.ingest(workspace, export_dir)

    assert orders_in_load_order(raw) == [i for i in range(1, 601) if i % 7]
    assert {row.label for row in raw.collect()} == {0.0}
    rejected = (
        workspace.staging.read("rejected_lines")
        .groupBy("file_name", "line_text")
        .count()
    )
    assert_same_rows(rejected, [("a 1+%.csv", 'not"csv', 42), ("b.csv", 'not"csv', 43)])


def test_large_export_is_written_as_ordered_part_files(
    spark, workspace, tmp_path, as_if_large
):
    lines = [
        (-i, "big.csv", format_csv_line(make_shipment(1000 - i))) for i in range(1000)
    ]
    exports.land_exports(
        create_small_dataframe(spark, lines, EXPORT_LINES), str(tmp_path / "in")
    )
    assert exports.list_exports(spark, str(tmp_path / "in")).count() == 8
    raw = staging.ingest(workspace, str(tmp_path / "in"))
    assert orders_in_load_order(raw) == list(range(1, 1001))


def test_ingest_reads_gzip_export_with_byte_order_mark(workspace, tmp_path):
    text = f"﻿{ingestion.HEADER}\n{format_csv_line(make_shipment(4))}\n"
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert orders_in_load_order(
        staging.ingest(workspace, str(tmp_path / "export.csv.gz"))
    ) == [4]
    assert workspace.raw.read("rejected_lines").isEmpty()


def test_ingest_is_idempotent(workspace, tmp_path):
    export_dir = write_export(
        tmp_path / "in", "a.csv", [make_shipment(1), make_shipment(1)]
    )
    staging.ingest(workspace, export_dir)
    staging.ingest(workspace, export_dir)
    assert orders_in_load_order(workspace.staging.read("raw")) == [1, 1]


def test_ingest_fails_when_export_is_missing(workspace, tmp_path):
    (tmp_path / "empty").mkdir()
    for dir_name in ("absent", "empty"):
        with pytest.raises(MissingDataError, match="no export"):
            staging.ingest(workspace, str(tmp_path / dir_name))


def test_each_export_is_appended_once_after_existing_rows(workspace, tmp_path):
    export_dir = write_export(
        tmp_path / "in", "z.csv", [make_shipment(1), make_shipment(2)]
    )
    assert orders_in_load_order(staging.append_exports(workspace, export_dir)) == [1, 2]
    write_export(
        tmp_path / "in", "a [new] 100%.csv", [make_shipment(3), make_shipment(1)]
    )
    for _ in range(2):
        staging.append_exports(workspace, export_dir)
        assert orders_in_load_order(workspace.staging.read("raw")) == [1, 2, 3, 1]


def test_exports_with_same_name_in_different_directories_are_both_loaded(
    workspace, tmp_path
):
    export_dir = str(tmp_path / "in box")
    for month, first_id in (("jan", 1), ("feb", 3)):
        write_export(
            Path(export_dir, month),
            "export.csv",
            [make_shipment(first_id), make_shipment(first_id + 1)],
        )
        appended = staging.append_exports(workspace, export_dir)
    assert orders_in_load_order(appended) == [1, 2, 3, 4]
    assert orders_in_load_order(staging.ingest(workspace, export_dir)) == [3, 4, 1, 2]
    assert_same_rows(
        workspace.raw.read("loaded_files"), [["feb/export.csv"], ["jan/export.csv"]]
    )


def test_ingest_preserves_nul_and_unicode_noncharacters(workspace, tmp_path):
    names = ["a\uffffb", 'a\x00,"b"', "\uffff", "\x00"]
    rows = [
        make_shipment(1, category_name=name, category_id="NA", label="2e0")
        for name in names
    ]
    raw = staging.ingest(
        workspace, write_export(tmp_path / "in", "a.csv", [*rows, "x\uffff,1.5"])
    )
    actual = raw.select(
        "payment_type", "profit_per_order", "category_id", "category_name", "label"
    )
    expected = [("CASH", 10.0, None, name, 2.0) for name in names]
    assert_same_rows(actual, [*expected, ("x\uffff", 1.5, None, None, None)])


def test_inferred_types_show_schema_drift(spark):
    rows = [
        make_shipment(1, label="1", category_id="3"),
        make_shipment(2, label="-1", sales="$9"),
    ]
    lines = create_small_dataframe(
        spark, [(1, "a.csv", format_csv_line(row)) for row in rows], EXPORT_LINES
    )
    types = collect_by_key(ingestion.infer_types(lines), "column_name", "inferred_type")
    columns = ("label", "category_id", "sales", "order_status")
    assert [types[name] for name in columns] == ["bigint", "double", "string", "double"]
    assert ingestion.infer_types(lines.limit(0)).count() == 41


def test_read_csv_infers_schema_and_fails_on_missing_file(spark, tmp_path):
    (tmp_path / "t.csv").write_text('name,amount\n"a ""b"", c",1.5\n d ,NaN\n')
    assert_same_rows(
        read_csv(spark, str(tmp_path / "t.csv")), [('a "b", c', 1.5), (" d ", None)]
    )
    with pytest.raises(MissingDataError):
        read_csv(spark, str(tmp_path / "absent.csv"))
