"""Tests for the codegen and shuffle cost of wide rows during a refresh."""

import re
from contextlib import ExitStack

from cargolens.operators import cleaning, weather
from cargolens.operators.dimensions import DIMENSIONS
from cargolens.operators.star import build_fact
from cargolens.plans import refresh
from cargolens.session import MAX_CODEGEN_FIELDS, session_settings, wide_row_settings
from cargolens.sources.datasets import Draft
from cargolens.sources.scratch import materialize
from tests.builders import (
    WIDE_ROW_BYTES,
    collect_by_key,
    make_recorded_weather,
    make_response,
    make_shipment,
    make_wide_shipments,
    write_export,
)
from tests.shuffles import measure_shuffle_bytes

JIT_METHOD_SIZE_LIMIT = 8000


def test_staging_write_codegen_stays_within_jit_method_size_limit(
    spark, workspace, tmp_path, monkeypatch, capsys
):
    max_method_sizes, original_write = {}, Draft.write

    def inspect_and_write(draft, table, df):
        if table in ("raw", "cleaned", "enriched") and table not in max_method_sizes:
            df.explain("codegen")
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", capsys.readouterr().out
            )
            max_method_sizes[table] = max(map(int, method_sizes), default=0)
        return original_write(draft, table, df)

    monkeypatch.setattr(Draft, "write", inspect_and_write)
    export_dir = write_export(
        tmp_path / "exports",
        "day.csv",
        [make_shipment(1), make_shipment(2), make_shipment(1)],
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        refresh.run_refresh(
            workspace,
            export_dir,
            make_recorded_weather(spark, [make_response(1)]),
            last_stage="enrich",
        )

    assert len(max_method_sizes) == 3
    assert 0 < max(max_method_sizes.values()) <= JIT_METHOD_SIZE_LIMIT
    assert collect_by_key(workspace.enriched.read("enriched"), "row_id", "temp") == {
        1: 20.0,
        2: 20.0,
    }


def test_overlapping_contexts_restore_setting_on_last_exit(spark):
    config_key = "spark.sql.codegen.maxFields"
    with session_settings(spark, {config_key: "77"}), ExitStack() as first_context:
        first_context.enter_context(wide_row_settings(spark))
        with wide_row_settings(spark):
            first_context.close()
            assert spark.conf.get(config_key) == str(MAX_CODEGEN_FIELDS)
        assert spark.conf.get(config_key) == "77"


def test_fact_shuffle_excludes_string_columns_of_broadcast_dimensions(spark):
    digest_exprs = [
        f"sha2(concat(id % 100, '-', {part}), 512)"
        for part in range(WIDE_ROW_BYTES // 128)
    ]
    raw_df = make_wide_shipments(
        spark,
        range(10_000),
        order_status="'OPEN'",
        market=" || ".join(digest_exprs),
        customer_id="double(xxhash64(id))",
        customer_city="sha2(string(id), 512)",
    )
    cleaned_df = cleaning.clean_shipments(raw_df, cleaning.ProfitBounds(0, 20))
    enriched_df = materialize(weather.add_null_weather(cleaned_df))
    dimensions = {d.name: materialize(d.build(enriched_df)) for d in DIMENSIONS}
    keys_by_row_id = {}

    def build_and_collect_fact():
        fact_df = build_fact(enriched_df, dimensions)
        keys_by_row_id.update(
            collect_by_key(fact_df, "row_id", "customer_key", "market_key")
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "150k"}):
        assert (
            0
            < measure_shuffle_bytes(spark, build_and_collect_fact)
            < 0.3 * 10_000 * WIDE_ROW_BYTES
        )
    assert keys_by_row_id == {
        row_id: (row_id + 1, row_id % 100 + 1) for row_id in range(10_000)
    }
