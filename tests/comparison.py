"""Helpers for comparing results with each other and with their SQL specifications."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cargolens.queries.specifications import build_sql_specification
from cargolens.sources.tables import INPUT_SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def run_sql(
    query_name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a named SQL specification in DuckDB and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        result = connection.sql(build_sql_specification(query_name))
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(query_name, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows are equal in any order, comparing doubles to nine significant digits."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple[str, list[float]]:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected_rows), key=get_sort_key)


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC from its definition, by comparing every positive-negative pair."""
    values = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return (
        np.sign(np.subtract.outer(values[is_positive], values[~is_positive])).mean() + 1
    ) / 2


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
