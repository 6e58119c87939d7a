"""Tests for the shuffle volume of a refresh with data quality checks."""

from pyspark.sql.functions import collect_set

from cargolens.plans import refresh, runs
from tests.builders import (
    WIDE_ROW_BYTES,
    collect_by_key,
    make_recorded_weather,
    make_response,
    make_wide_shipments,
)
from tests.shuffles import measure_shuffle_bytes


def test_staging_and_quality_checks_do_not_shuffle_unique_rows(spark, workspace):
    raw_df = make_wide_shipments(spark, range(2000), order_id="double(id % 1990)")
    service = make_recorded_weather(spark, [make_response(1)])

    def run_staging():
        refresh.run_refresh(workspace, raw_df, service, last_stage="enrich")

    assert measure_shuffle_bytes(spark, run_staging) < 0.2 * 2000 * WIDE_ROW_BYTES
    temperatures = collect_by_key(workspace.enriched.read("enriched"), "row_id", "temp")
    assert temperatures == dict.fromkeys(range(1990), 20.0)
    assert runs.read_check_results(workspace).agg(collect_set("checked")).first()[
        0
    ] == [2000]
