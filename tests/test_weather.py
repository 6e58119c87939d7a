import io
import time
import uuid
from pathlib import Path
from urllib.error import HTTPError

import pytest

from cargolens.operators import cleaning, weather
from cargolens.plans import staging
from cargolens.queries import inputs
from cargolens.schemas import DOUBLE, WEATHER_COLUMNS, build_schema
from cargolens.session import session_settings, create_small_dataframe
from cargolens.sources import weather_service
from cargolens.sources.weather_service import LiveWeather
from tests.builders import (
    collect_by_key,
    parse_utc_timestamp,
    make_raw_table,
    make_recorded_weather,
    make_response,
    make_shipment,
    make_weather_body,
)
from tests.comparison import assert_same_rows, physical_plan

FENCES = cleaning.ProfitBounds(0.0, 20.0)
NULL_WEATHER = (None, None, None)


def make_cleaned_shipments(spark, *latitudes):
    rows = [
        make_shipment(row_id, latitude=latitude)
        for row_id, latitude in enumerate(latitudes)
    ]
    return cleaning.clean_shipments(make_raw_table(spark, rows), FENCES)


def pairs(spark, *latitudes):
    rows = [(latitude, 2.0) for latitude in latitudes]
    return create_small_dataframe(
        spark, rows, build_schema(latitude=DOUBLE, longitude=DOUBLE)
    )


def make_logging_fetch(log_dir: Path, failures_by_latitude: dict[float, int]):
    """Return a fake fetch that writes one file per call and fails the first N calls per latitude."""
    log_dir.mkdir()
    body = make_weather_body()

    def fetch(latitude, _):
        previous_calls = len(list(log_dir.glob(f"{latitude}_*")))
        (log_dir / f"{latitude}_{uuid.uuid4().hex}").write_text(str(time.time()))
        if previous_calls < failures_by_latitude.get(latitude, 0):
            raise TimeoutError
        return 200, body

    return fetch


def read_call_times(log_dir: Path, pattern: str = "*"):
    return sorted(float(path.read_text()) for path in log_dir.glob(pattern))


@pytest.mark.parametrize("variant_repeats", ["true", "false"])
def test_parse_responses_handles_valid_and_malformed_bodies(spark, variant_repeats):
    cases = [
        (
            200,
            '{"id": 1, "id": 2, "main": {"temp": 4, "temp": 5}}',
            (True, 5.0, None, None),
        ),
        (
            200,
            '{"main": {"temp": 4}, "main": {"humidity": 6}}',
            (True, None, 6.0, None),
        ),
        (
            200,
            r'{"main": "{\"temp\": 4}", "weather": {"main": "A"}}',
            (True, *NULL_WEATHER),
        ),
        (200, '{"main": [{"temp": 4}]}', (True, *NULL_WEATHER)),
        (200, r'{"we\u0061ther": [{"main": "\""}]}', (True, None, None, '"')),
        (200, '{"other": [1, 2,], "main": {"temp": 4}}', (False, *NULL_WEATHER)),
        (200, '{"main": {"temp": 4}, "cut": "off}', (False, *NULL_WEATHER)),
        (200, make_weather_body(30, 80.5, "Rain"), (True, 30.0, 80.5, "Rain")),
        (
            200,
            '{"main": {"temp": "3", "humidity": 1e2}, "weather": []}',
            (True, None, 100.0, None),
        ),
        (
            200,
            '{"weather": [{"main": "A"}, {"main": "B"}], "main": null}',
            (True, None, None, "A"),
        ),
        (200, '{"Main": {"temp": 1}, "weather": [{"main": 5}]}', (True, *NULL_WEATHER)),
        (200, '{"main": {"temp": 1e999}}', (True, *NULL_WEATHER)),
        (200, "{}", (True, *NULL_WEATHER)),
        (200, "{} {}", (False, *NULL_WEATHER)),
        (200, "{},1]", (False, *NULL_WEATHER)),
        (200, "{'main': {}}", (False, *NULL_WEATHER)),
        (200, '{"main": {"temp": NaN}}', (False, *NULL_WEATHER)),
        (200, "[{}]", (False, *NULL_WEATHER)),
        (200, None, (False, *NULL_WEATHER)),
        (429, make_weather_body(), (False, *NULL_WEATHER)),
        (None, make_weather_body(), (False, *NULL_WEATHER)),
    ]
    responses = [
        make_response(i, status=status, body=body)
        for i, (status, body, _) in enumerate(cases)
    ]
    expected = {i: readings for i, (_, _, readings) in enumerate(cases)}
    with session_settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": variant_repeats}
    ):
        parsed_df = weather.parse_responses(
            make_recorded_weather(spark, responses).responses
        )
        assert (
            collect_by_key(parsed_df, "response_id", "ok", *WEATHER_COLUMNS) == expected
        )


def test_filter_does_not_duplicate_body_validation(spark, tiny_dir):
    responses_df = spark.read.parquet(f"{tiny_dir}/weather_responses.parquet")
    plan = physical_plan(weather.get_valid_readings(responses_df).filter("temp > 0"))
    assert plan.count("regexp_replace") == 1


def test_enrichment_uses_first_response_even_if_failed(spark, workspace):
    service = make_recorded_weather(
        spark,
        [
            make_response(2, body=make_weather_body(temp=9)),
            make_response(1, body=make_weather_body(temp=5)),
            make_response(3, latitude=4.0, status=500),
            make_response(4, latitude=4.0),
        ],
    )
    enriched_df = staging.enrich(
        workspace,
        make_cleaned_shipments(spark, 1.0, 1.0000004, 4.0, 6.0, None),
        service,
    )
    assert collect_by_key(enriched_df, "row_id", "temp") == {
        0: 5.0,
        1: 5.0,
        2: None,
        3: None,
        4: None,
    }
    assert_same_rows(workspace.backup("enriched").read("enriched"), enriched_df)


def test_enrichment_skips_write_for_empty_input(spark, workspace):
    assert staging.enrich(
        workspace, make_cleaned_shipments(spark), make_recorded_weather(spark, [])
    ).isEmpty()
    assert not Path(workspace.root).exists()


def test_as_of_join_uses_latest_reading_on_or_before_utc_ship_date(spark):
    responses = [
        make_response(1, requested_at=parse_utc_timestamp("2022-03-04 23:59")),
        make_response(2, requested_at=parse_utc_timestamp("2022-03-04 23:59")),
        make_response(3, requested_at=parse_utc_timestamp("2022-03-04 08:00")),
        make_response(4, requested_at=parse_utc_timestamp("2022-03-05 00:00")),
        make_response(
            5, latitude=4.0, requested_at=parse_utc_timestamp("2021-03-04 00:00")
        ),
        make_response(6, latitude=4.0, status=500),
    ]
    shipments_df = make_cleaned_shipments(spark, 1.0, 4.0, 6.0)
    joined_df = weather.join_weather_as_of_ship_date(
        shipments_df, make_recorded_weather(spark, responses).responses
    )
    expected = {0: (2, 0), 1: (5, 365), 2: (None, None)}
    assert collect_by_key(joined_df, "row_id", "response_id", "age_days") == expected


def test_cache_calls_live_service_once_per_coordinate_pair(spark, workspace, tmp_path):
    log_dir = tmp_path / "calls"
    service = LiveWeather(
        make_logging_fetch(log_dir, {3.0: 1}), lookups_per_second=1000, slice_size=2
    )

    first_run_df = staging.extend_weather_cache(
        workspace, make_cleaned_shipments(spark, 1.0, 1.0, 2.0, 3.0), service
    )
    assert collect_by_key(first_run_df, "latitude", "temp") == {
        1.0: 20.0,
        2.0: 20.0,
        3.0: None,
    }
    second_run_df = staging.extend_weather_cache(
        workspace, make_cleaned_shipments(spark, 3.0, 4.0), service
    )
    expected_sources = {1.0: "cache", 2.0: "cache", 3.0: "cache", 4.0: "fetched"}
    assert collect_by_key(second_run_df, "latitude", "source") == expected_sources
    third_run_df = staging.extend_weather_cache(
        workspace, make_cleaned_shipments(spark, 3.0, 4.0), service
    )
    assert third_run_df.count() == len(read_call_times(log_dir)) == 4


def test_salted_enrichment_cleans_rows_only_once(spark, tiny_dir, as_if_large):
    plan = physical_plan(inputs.build_enriched_shipments(spark, tiny_dir))
    assert "_salt" in plan and plan.count("Exchange hashpartitioning(order_id") == 1


def test_live_retries_use_exponential_backoff_and_stop_on_success(spark, tmp_path):
    log_dir = tmp_path / "calls"
    service = LiveWeather(
        make_logging_fetch(log_dir, {2.0: 1, 3.0: 9}), first_pause_seconds=0.7
    )
    results_df = service.look_up(pairs(spark, 1.0, 2.0, 3.0), max_attempts=3)
    expected = {1.0: (1, True), 2.0: (2, True), 3.0: (3, False)}
    assert collect_by_key(results_df, "latitude", "attempts", "succeeded") == expected
    assert len(read_call_times(log_dir)) == 6
    first_time, second_time, third_time = read_call_times(log_dir, "3.0_*")
    assert second_time - first_time >= 0.7 and third_time - second_time >= 1.4


def test_rate_limit_is_enforced_across_tasks(spark, tmp_path):
    service = LiveWeather(
        make_logging_fetch(tmp_path / "calls", {}), lookups_per_second=50
    )
    service.look_up(pairs(spark, *map(float, range(60))))
    call_times = read_call_times(tmp_path / "calls")
    assert call_times[-1] - call_times[0] >= (60 - service.connections) / 50 - 0.01


def test_http_fetch_returns_status_code_on_http_error(monkeypatch):
    def fake_urlopen(url, timeout):
        if "lat=0.000001" not in url:
            raise HTTPError(url, 429, "slow down", None, None)
        response = io.BytesIO(b"{}")
        response.status = 200
        return response

    monkeypatch.setattr(weather_service, "urlopen", fake_urlopen)
    fetch = weather_service.http_fetch(
        "https://weather.invalid/?lat={latitude}&lon={longitude}"
    )
    assert fetch(1e-6, 2.0) == (200, "{}")
    assert fetch(5.0, 2.0) == (429, "")
