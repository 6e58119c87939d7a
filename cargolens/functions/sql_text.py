"""Helpers for escaping SQL identifiers and literals and adding columns from SQL expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column, table or database name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | float | None) -> str:
    """Format a string or double as a lossless SQL literal. None becomes a null double."""
    if isinstance(value, str):
        # The brace is escaped because Spark substitutes ${...} anywhere in SQL text.
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def sql_in(value: str, choices: Iterable[str]) -> str:
    """Build a SQL IN predicate that tests `value` against the given strings."""
    return f"{value} IN ({', '.join(map(sql_literal, choices))})"


def with_columns(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Add or replace columns, each given as a Column or a SQL expression over the input."""
    return rows.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in columns.items()
        }
    )
