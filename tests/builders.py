"""Builders for small synthetic test data. No value describes a real customer or place."""

import csv
import datetime
import io
import json
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cargolens import schemas
from cargolens.functions.sql_text import with_columns
from cargolens.operators.ingestion import HEADER
from cargolens.session import create_small_dataframe
from cargolens.sources.scratch import materialize
from cargolens.sources.weather_service import RecordedWeather

NAN = float("nan")
INF = float("inf")
WIDE_ROW_BYTES = 1024


def make_shipment(row_id: int, **overrides) -> dict:
    """Build a raw row that passes every cleaning rule and has a unique order line key."""
    return {
        "row_id": row_id,
        "order_id": float(row_id),
        "customer_id": 10.0,
        "product_card_id": 5.0,
        "order_date": "2022-03-01",
        "shipping_date": "2022-03-04",
        "sales": 100.0,
        "profit_per_order": 10.0,
        "order_item_product_price": 50.0,
        "order_item_quantity": 2.0,
        "order_item_discount_rate": 0.1,
        "payment_type": "CASH",
        "shipping_mode": "Standard Class",
        "market": "North",
        "customer_segment": "Household",
        "order_city": "Alder",
        "order_state": "Birch",
        "latitude": 1.0,
        "longitude": 2.0,
        "label": 0.0,
    } | overrides


def make_weather_body(temp=20.0, humidity=50, condition="Rain") -> str:
    main = {"temp": temp, "humidity": humidity}
    return json.dumps({"main": main, "weather": [{"main": condition}]})


def parse_utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_response(response_id: int, **overrides) -> dict:
    """Build a successful weather response for the default coordinates of `make_shipment`."""
    return {
        "response_id": response_id,
        "latitude": 1.0,
        "longitude": 2.0,
        "requested_at": parse_utc_timestamp("2022-03-01 12:00"),
        "status": 200,
        "body": make_weather_body(),
    } | overrides


def make_request(request_id: int, **overrides) -> dict:
    """Build a valid what-if request."""
    return {
        "request_id": request_id,
        "requested_at": parse_utc_timestamp("2024-01-01 12:00"),
        "sales": 200.0,
        "profit_per_order": 20.0,
        "order_item_quantity": 5,
        "order_item_product_price": 40.0,
        "discount_percent": 10.0,
        "shipping_mode": "Standard Class",
    } | overrides


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_raw_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, schemas.RAW_SHIPMENTS, rows)


def make_wide_shipments(
    spark: SparkSession, row_ids: range, **overrides: str
) -> DataFrame:
    """Materialize `make_shipment` rows with an incompressible status and SQL `overrides`."""
    digests = [
        f"sha2(concat(id, '-', {part}), 512)" for part in range(WIDE_ROW_BYTES // 128)
    ]
    default_exprs = {
        "row_id": "id",
        "order_id": "double(id)",
        "order_status": " || ".join(digests),
    }
    df = spark.range(row_ids.start, row_ids.stop, 1, 2).join(
        make_raw_table(spark, [make_shipment(0)])
    )
    return materialize(
        with_columns(df, **default_exprs | overrides).select(
            *schemas.RAW_SHIPMENTS.names
        )
    )


def make_recorded_weather(
    spark: SparkSession, responses: Iterable[dict]
) -> RecordedWeather:
    return RecordedWeather(make_dataframe(spark, schemas.WEATHER_RESPONSES, responses))


def format_csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        [row.get(name) for name in schemas.SOURCE_COLUMNS]
    )
    return buffer.getvalue().removesuffix("\r\n")


def write_export(
    output_dir: Path, file_name: str, rows: Iterable[dict | str], line_end: str = "\n"
) -> str:
    """Write a CSV export with a header and return its directory. String rows are written as is."""
    output_dir.mkdir(parents=True, exist_ok=True)
    lines = [
        HEADER,
        *[row if isinstance(row, str) else format_csv_line(row) for row in rows],
    ]
    (output_dir / file_name).write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    return str(output_dir)


def collect_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect rows into a dict from a unique key to one value, a tuple of values, or the row."""
    rows = df.collect()
    values_by_key = {
        row[key_column]: tuple(row[name] for name in value_columns) or row
        for row in rows
    }
    assert len(values_by_key) == len(rows)
    return (
        {k: value[0] for k, value in values_by_key.items()}
        if len(value_columns) == 1
        else values_by_key
    )
