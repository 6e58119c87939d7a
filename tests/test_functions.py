import csv
import datetime
import random

import pytest
from pyspark.sql.functions import col, when

from cargolens.functions import csv_fields, dates, draws, numbers
from cargolens.functions.sql_text import sql_literal, quote_identifier
from cargolens.schemas import DOUBLE, INT, TEXT, TIMESTAMP, build_schema
from cargolens.session import session_settings, create_small_dataframe
from tests.builders import INF, NAN, parse_utc_timestamp


def evaluate(spark, expression, data_type, values):
    """Evaluate `expression` with `values` as column `x` and return the results in input order."""
    df = create_small_dataframe(
        spark, enumerate(values), build_schema(position=INT, x=data_type)
    )
    return [value for _, value in sorted(df.select("position", expression).collect())]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_integer_string_truncates_toward_zero(spark, ansi):
    cases = {
        10.7: "10",
        -0.5: "0",
        -3.9: "-3",
        12345678.9: "12345678",
        -(2.0**63): "-9223372036854775808",
        2.0**63: None,
        NAN: None,
        -INF: None,
        None: None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, numbers.to_integer_string("x"), DOUBLE, cases) == list(
            cases.values()
        )


def test_rounding_is_half_even_and_normalizes_negative_zero(spark):
    rounded = evaluate(
        spark, numbers.round_half_even("x", 2), DOUBLE, [0.125, 0.375, -1e-9, NAN]
    )
    assert list(map(repr, rounded)) == ["0.12", "0.38", "0.0", "None"]


def test_money_sum_is_exact_and_handles_very_large_amounts(spark):
    def sum_amounts(*amounts):
        df = create_small_dataframe(
            spark, [[amount] for amount in amounts], build_schema(x=DOUBLE)
        )
        return df.agg(numbers.money_sum("x")).first()[0]

    assert sum_amounts(0.1, 0.2) == 0.3
    assert sum_amounts(0.00005, -2.00005) == -2.0
    assert sum_amounts(1e300, 1.0) == 1e300


def test_parse_date_prefix_accepts_only_valid_dates_in_supported_formats(spark):
    march_first = datetime.date(2022, 3, 1)
    valid = [
        "2022-03-01",
        "  2022-03-01 00:30:00+01:00 ",
        "2022-03-01T23:30:00-11:00",
        "2022-03-01+14:00",
        "3/1/2022 0:30",
        "03/01/2022 and\nmore",
    ]
    invalid = [
        None,
        "",
        "2022-02-30",
        "2022-3-1",
        "13/1/2022",
        "3/1/22",
        "2022-03-01x",
        "2022-03-01\n",
        "\t2022-03-01",
        "0000-01-01",
        "２０２２-03-01",
    ]
    parsed = evaluate(spark, dates.parse_date_prefix("x"), TEXT, valid + invalid)
    assert parsed == [march_first] * len(valid) + [None] * len(invalid)


def test_utc_date_ignores_the_session_time_zone(spark):
    timestamps = [
        parse_utc_timestamp("2024-01-01 23:59:59"),
        parse_utc_timestamp("1969-12-31 23:59:59.5"),
    ]
    utc_dates = evaluate(spark, dates.utc_date("x"), TIMESTAMP, timestamps)
    assert utc_dates == [timestamp.date() for timestamp in timestamps]


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    values = [
        "it's",
        "a\\b\\'",
        "${spark.master}",
        "a\nb\\u0041",
        "",
        0.1 + 0.2,
        5e-324,
        INF,
        None,
    ]
    row = (
        spark.range(1)
        .selectExpr(*map(sql_literal, values), f"1 AS {quote_identifier('a`.b')}")
        .first()
    )
    assert list(row)[:-1] == values
    assert row["a`.b"] == 1


def test_random_draws_are_uniform_and_independent_across_salts(spark):
    id_col = col("id")
    df = spark.range(20_000).select(
        draws.random_uniform(id_col, 42, "one").alias("a"),
        draws.random_uniform(id_col, 42, "other").alias("b"),
    )
    low, high, mean, correlation = df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03


def reference_split_csv(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, start, in_quotes = [], 0, False
    for index, character in enumerate(line + ","):
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append(line[start:index])
            start = index + 1
    for field in fields:
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        if '"' in (field[1:-1].replace('""', "") if is_quoted else field):
            return None
    return (
        None
        if in_quotes
        else [f[1:-1].replace('""', '"') if '"' in f else f for f in fields]
    )


def test_csv_parsing_matches_reference_on_random_lines(spark):
    rng = random.Random(1)
    tokens = ['"', '"', '""', ",", ",", "a", " ", "\\", "#", "\t", "\r", "é", "'"]
    lines = sorted(
        {"".join(rng.choices(tokens, k=rng.randrange(1, 9))) for _ in range(20_000)}
    )
    line_col = col("x")
    record = csv_fields.parse_record(line_col, build_schema(a=TEXT, b=TEXT, c=TEXT))
    parsed = evaluate(
        spark,
        when(csv_fields.is_valid_record(line_col, [False] * 3), record),
        TEXT,
        lines,
    )

    for text, row in zip(lines, parsed):
        fields = reference_split_csv(text)
        if fields is None or len(fields) > 3:
            assert row is None, text
        else:
            assert [value or "" for value in row] == fields + [""] * (
                3 - len(fields)
            ), text


def test_numeric_fields_accept_only_decimals_and_null_markers(spark):
    valid = ["12", "-1.", "+.5", "2.0E+07", '"3"', "", '""', "NA", '"nan"']
    invalid = [
        " 1",
        "1 ",
        "1f",
        "1d",
        "0x1",
        "1e",
        ".",
        "Infinity",
        "$8",
        "two",
        "na",
        "١",
    ]
    results = evaluate(
        spark,
        csv_fields.is_valid_record(col("x"), [True, False]),
        TEXT,
        valid + invalid,
    )
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_very_long_fields_are_not_truncated(spark):
    line = '"' + 'a,""' * 20_000 + '"'
    record = csv_fields.parse_record(col("x"), build_schema(a=TEXT))
    [row] = evaluate(
        spark, when(csv_fields.is_valid_record(col("x"), [False]), record), TEXT, [line]
    )
    assert list(row) == next(csv.reader([line]))
