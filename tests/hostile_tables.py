"""Small synthetic input tables in which nearly every row contains an edge case."""

import csv
import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cargolens.operators.features import SHIPPING_MODES
from cargolens.operators.ingestion import HEADER
from cargolens.schemas import DOUBLE, SOURCE_TYPES
from cargolens.sources.tables import INPUT_SCHEMAS
from tests.builders import (
    INF,
    NAN,
    format_csv_line,
    parse_utc_timestamp,
    make_request,
    make_response,
    make_weather_body,
)

EDGE_CASE_TEXTS = [
    *[None, "", " ", "a,b", 'say "hi"', "back\\slash"],
    *["Ünï", "ünï", "𝒳", "ｘ", "a.b`c", "x" * 300],
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -0.0, -0.5, 12345678.9]
EDGE_CASE_DATES = [
    "2023-02-30",
    "1/2/2023 9:00",
    " 2022-12-31T23:59:59-11:00",
    "2023-1-5",
    "junk",
    "",
]
RAW_COORDINATES = [
    (1.00000049, 2),
    (1.0000004, 2),
    (-1e-8, 0),
    (95.5, -200.25),
    (7.25, 8.5),
    (3, 4),
]
ROUNDED_COORDINATES = [
    (1.0, 2.0),
    (-0.0, 0.0),
    (95.5, -200.25),
    (7.25, 8.5),
    (None, 2.0),
    (NAN, NAN),
]
EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"main": {"temp": "hot", "humidity": 7}, "weather": [{"main": 3}]}',
    '{"main": 5, "weather": {"main": "Rain"}}',
    '\n{ "Main": {"temp": 1},\n "main": {"temp": 3e1, "humidity": true}, "weather": [] } ',
    make_weather_body()[:-1],
    make_weather_body() + " and more",
    make_weather_body() + "]",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    row_ids = rng.sample(range(-100, 10**12), 900)
    raw_rows = [
        {"row_id": row_id, **_random_order_line(rng)} for row_id in [-5, *row_ids]
    ]
    tables = {
        "raw_shipments": raw_rows,
        "export_lines": _random_export_lines(rng, raw_rows),
        "weather_responses": [
            _random_response(rng, i) for i in rng.sample(range(10**6), 90)
        ],
        "weather_cache": [
            {"latitude": 7.25, "longitude": 8.5},
            {"latitude": 50.0, "longitude": 60.0, "temp": 3.0, "weather": "Snow"},
        ],
        "scoring_requests": _with_duplicates(
            rng, [_random_request(rng, i) for i in range(150)]
        ),
        "prediction_log": _with_duplicates(
            rng, [_random_prediction(rng, i) for i in range(300)]
        ),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")


def _random_order_line(rng: random.Random) -> dict:
    order_date = datetime.date(2022, 10, 20) + datetime.timedelta(rng.randrange(300))
    shipping_date = order_date + datetime.timedelta(rng.randrange(-1, 9))
    row = {
        name: (
            rng.randrange(400) / 4 if dtype == DOUBLE else f"{name} {rng.randrange(3)}"
        )
        for name, dtype in SOURCE_TYPES.items()
    }
    row |= dict(zip(("latitude", "longitude"), rng.choice(RAW_COORDINATES)))
    row |= {
        "order_id": rng.choice([1e19, *[rng.randrange(400) + rng.random()] * 30]),
        "customer_id": rng.choice([7.0, 7.9, float(rng.randrange(40))]),
        "product_card_id": float(rng.randrange(9)),
        "order_date": rng.choice(
            [rng.choice(EDGE_CASE_DATES), *[f"{order_date} 00:30:00+01:00"] * 20]
        ),
        "shipping_date": rng.choice(
            [rng.choice(EDGE_CASE_DATES), *[str(shipping_date)] * 20]
        ),
        "profit_per_order": rng.choice(
            [-1e7, 90.0, *[rng.randrange(-20, 40) / 8] * 40]
        ),
        "order_item_quantity": float(rng.randrange(-1, 5)),
        "order_item_discount_rate": rng.choice([0.0, 0.1, 0.25, -0.00001, 10.0]),
        "payment_type": rng.choice(["CASH", "debit", "Transfer", "CASH ", "BARTER"]),
        "market": rng.choice(["Avrenia", "Avrenia", "avrenia", "Dovrath"]),
        "shipping_mode": rng.choice([*SHIPPING_MODES, "standard class"]),
        "label": rng.choice([-1.0, 0.0, 0.0, 1.0, 1.0, 2.0, 0.5, 1e12, None]),
    }
    for name in rng.sample(sorted(row), 2):
        row[name] = rng.choice(
            EDGE_CASE_NUMBERS if SOURCE_TYPES[name] == DOUBLE else EDGE_CASE_TEXTS
        )
    return row


def _random_export_lines(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    """Generate new, duplicate and updated export lines, some deliberately malformed."""
    lines = [{"line_id": -1, "file_name": "only a header.csv", "line_text": HEADER}]
    for line_id in rng.sample(range(10**9), 500):
        existing_row = rng.choice(raw_rows)
        row = rng.choice(
            [
                _random_order_line(rng),
                _random_order_line(rng),
                existing_row,
                existing_row | {"label": 1.0},
            ]
        )
        line = format_csv_line(row)
        edge_case_lines = [
            "",
            HEADER,
            line + ",extra",
            line[: len(line) // 2],
            f'"{line}',
            f'x"{line}',
            f" {line} ",
            format_csv_line(
                row
                | {"sales": rng.choice(["two", " 5", "2.0E+02", ".5", "NA", "1e999"])}
            ),
            format_csv_line(
                row | {"market": rng.choice(["None", "none", "a\rb", "#1"])},
                csv.QUOTE_ALL,
            ),
        ]
        file_name = rng.choice(["b.csv", "B.csv", "_a b+c%41.csv", "é/ü=[1]*.csv", ""])
        line_text = rng.choice(edge_case_lines) if rng.random() < 0.3 else line
        lines.append(
            {"line_id": line_id, "file_name": file_name, "line_text": line_text}
        )
    return lines


def _random_timestamp(rng: random.Random, num_dates: int) -> datetime.datetime:
    """Generate a timestamp near midnight UTC, from few enough values that ties are common."""
    offset = datetime.timedelta(
        days=rng.randrange(num_dates) * 20, minutes=rng.choice([-1, 0])
    )
    return parse_utc_timestamp("2022-11-01 00:00") + offset


def _random_response(rng: random.Random, response_id: int) -> dict:
    latitude, longitude = rng.choice(ROUNDED_COORDINATES)
    valid_body = make_weather_body(
        rng.choice([-3, 10, 10.5, 30]), rng.randrange(100), rng.choice(["", "Fog"])
    )
    return make_response(
        response_id,
        latitude=latitude,
        longitude=longitude,
        requested_at=_random_timestamp(rng, 8),
        status=rng.choice([200, 200, 200, 200, 429, None]),
        body=rng.choice([valid_body, valid_body, rng.choice(EDGE_CASE_BODIES)]),
    )


def _random_request(rng: random.Random, request_id: int) -> dict:
    boundary_values = {
        "sales": [0.99, 1.0, 1e9, 1e9 + 1, NAN, None],
        "profit_per_order": [-1e9, 0.0, INF, None],
        "order_item_quantity": [0, 1, 50, 51, 1000, 1001, None],
        "order_item_product_price": [0.99, 1.0, INF],
        "discount_percent": [-0.1, 0.0, 20.0, 20.5, 100.0, 100.5, NAN],
        "shipping_mode": ["standard class", "", None],
        "ship_date": [datetime.date(2024, 2, 29)],
    }
    overrides = {
        name: rng.choice(boundary_values[name])
        for name in rng.sample(sorted(boundary_values), 2)
    }
    return (
        make_request(request_id, shipping_mode=rng.choice(SHIPPING_MODES)) | overrides
    )


def _random_prediction(rng: random.Random, prediction_id: int) -> dict:
    version = rng.choice(["v1", "v1", "V1", "", "never delayed", "never known"])
    labels = {"never delayed": [0, -1], "never known": [None, 2]}.get(
        version, [-1, 0, 1, 1, None]
    )
    return {
        "prediction_id": prediction_id,
        "model_version": version,
        "scored_at": _random_timestamp(rng, 2),
        "shipping_mode": rng.choice([*SHIPPING_MODES, None]),
        "order_item_quantity": rng.choice([50, 51, None]),
        "discount_percent": rng.choice([20.0, 20.5, NAN, INF, None]),
        "score": rng.choice([0.0, -0.0, 0.5, 1.0, 1.5, NAN, None, *[rng.random()] * 7]),
        "label": rng.choice(labels),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.sample(rows, 20) + [rows[0]] * 60
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
