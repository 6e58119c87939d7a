import re

import pytest

from cargolens import cli
from tests.builders import (
    collect_by_key,
    make_raw_table,
    make_recorded_weather,
    make_response,
    make_shipment,
    make_weather_body,
    write_export,
)


@pytest.fixture
def run(workspace):
    def run(*args):
        workspace_args = [
            "--root",
            workspace.root,
            "--catalog-prefix",
            workspace.catalog_prefix,
        ]
        return cli.main([*workspace_args, *args])

    return run


def test_refresh_retries_and_caches_weather_and_stream_reuses_it(
    spark, workspace, run, tmp_path, capsys
):
    def write_weather_log(name, responses):
        make_recorded_weather(spark, responses).responses.write.parquet(
            str(tmp_path / name)
        )
        return "--weather-log", str(tmp_path / name)

    def read_weather_results():
        return collect_by_key(
            workspace.enriched.read("weather_answers"), "latitude", "source", "temp"
        )

    options = [
        "--exports",
        write_export(tmp_path / "in", "a.csv", [make_shipment(1, label=None)]),
    ]
    options += ["--weather-attempts", "2", "--weather-cache"]
    flaky_log_args = write_weather_log(
        "flaky", [make_response(1, status=500), make_response(2)]
    )
    assert run(
        "refresh", *options, *flaky_log_args
    ) == 0 and read_weather_results() == {1.0: ("fetched", 20.0)}
    assert run("runs", "verdicts") == 0
    assert (
        len(re.findall("completeness|validity|consistency", capsys.readouterr().out))
        == 20
    )

    hot_body = make_weather_body(temp=35)
    later_log_args = write_weather_log(
        "later",
        [
            make_response(1, body=hot_body),
            make_response(2, latitude=8.0, body=hot_body),
        ],
    )
    assert run("refresh", "--stage", "enrich", *options, *later_log_args) == 0
    assert read_weather_results() == {1.0: ("cache", 20.0)}

    new_shipments = [
        make_shipment(5),
        make_shipment(6, latitude=8.0, order_state="Cedar"),
    ]
    make_raw_table(spark, new_shipments).write.parquet(str(tmp_path / "raw"))
    assert (
        run(
            "stream",
            "enrich",
            "--source",
            str(tmp_path / "raw"),
            "--once",
            *later_log_args,
        )
        == 0
    )
    assert run("load-streamed") == 0
    assert collect_by_key(workspace.dw.read("ml_view"), "row_id", "weather_temp") == {
        5: 20.0,
        6: 35.0,
    }


@pytest.mark.parametrize(
    "command", ["dashboard", "train", "restore", "refresh", "audit"]
)
def test_command_exits_with_error_when_input_is_missing(run, command, caplog):
    assert run(command) == 1
    assert f"{command} failed" in caplog.text
