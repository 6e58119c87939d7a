"""Tests that streaming micro-batches avoid unnecessary copies and shuffles."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from cargolens.operators.cleaning import ProfitBounds
from cargolens.streaming import staging
from cargolens.streaming.jobs import build_append_job
from cargolens.streaming.replay import replay_table
from tests.builders import (
    WIDE_ROW_BYTES,
    collect_by_key,
    make_recorded_weather,
    make_response,
    make_wide_shipments,
)
from tests.shuffles import measure_shuffle_bytes


def test_micro_batch_shuffles_full_rows_only_for_weather_join(
    spark, workspace, as_if_large
):
    batch_df = make_wide_shipments(
        spark,
        range(2000),
        order_id="double(nullif(id % 1990, 0))",
        sales="if(id = 1, NULL, 100D)",
    )
    bounds = ProfitBounds(0.0, 20.0)
    service = make_recorded_weather(spark, [make_response(1)])
    actual = {}

    def enrich():
        enriched_df = staging.enrich_batch(workspace, batch_df, bounds, service)
        actual.update(collect_by_key(enriched_df, "row_id", "reason", "temp"))

    assert measure_shuffle_bytes(spark, enrich) < 1.5 * 2000 * WIDE_ROW_BYTES
    assert actual == dict.fromkeys(range(1990), (None, 20.0)) | {
        1: ("missing_required", 20.0)
    }


def test_multi_file_table_is_streamed_without_copying(spark, tmp_path):
    num_files = 3 * spark.sparkContext.defaultParallelism
    table_dir = tmp_path / "raw_shipments.parquet"
    table_dir.mkdir()
    for i in range(num_files):
        pq.write_table(pa.table({"row_id": [i]}), table_dir / f"{i}.parquet")
        os.utime(table_dir / f"{i}.parquet", (0, 1e9 + i * 1e6))

    stream_df = replay_table(spark, str(tmp_path), "raw_shipments")
    job = build_append_job(
        stream_df.select("row_id", "_metadata.file_name"), str(tmp_path / "sink")
    )
    source_files = collect_by_key(job.catch_up(), "row_id", "file_name")
    assert source_files == {i: f"{i}.parquet" for i in range(num_files)}
    assert len(list(tmp_path.glob("sink/checkpoint/commits/[0-9]*"))) == 3
