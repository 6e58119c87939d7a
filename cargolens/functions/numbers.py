"""Numeric expressions for doubles where NaN and infinity represent missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from cargolens.functions.sql_text import quote_identifier


def finite_or_null(value: str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return expr(_finite_or(value, "NULL"))


def finite_or_zero(value: str) -> Column:
    """Return the value as a double, or 0 if it is null, NaN or infinite."""
    return expr(_finite_or(value, "0D"))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    select_exprs = []
    for name, data_type in df.dtypes:
        column = quote_identifier(name)
        replacement = f"{_finite_or(column, 'NULL')} AS {column}"
        select_exprs.append(replacement if data_type == "double" else column)
    return df.selectExpr(*select_exprs)


def truncate_to_long(value: str) -> Column:
    """Truncate toward zero to a bigint, returning null for missing values or on overflow."""
    return expr(_truncate_to_long_sql(value))


def to_integer_string(value: str) -> Column:
    """Normalize a numeric id to a truncated integer string, e.g. 10.7 becomes '10'."""
    return expr(f"string({_truncate_to_long_sql(value)})")


def round_half_even(value: str, digits: int) -> Column:
    """Round half to even at `digits` decimals in double arithmetic, normalizing -0.0 to 0.0."""
    return finite_or_null(f"rint(({value}) * 1e{digits}) / 1e{digits} + 0D")


def money_sum(value: str) -> Column:
    """Sum amounts as decimals with scale 4 so the result is independent of row order.

    Amounts too large to sum as decimals have no fractional part and are summed as doubles.
    """
    fits_decimal = f"abs({value}) < 1e20"
    decimal_sum = f"sum(CAST(if({fits_decimal}, {value}, 0D) AS DECIMAL(28, 4)))"
    return expr(f"double({decimal_sum}) + sum(if({fits_decimal}, 0D, {value}))")


def to_indicator(condition: str) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return expr(f"if({condition}, 1, 0)")


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def _finite_or(value: str, fallback: str) -> str:
    """Build SQL that returns `value` if it is finite, otherwise `fallback`.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return f"if(abs(double({value})) < double('inf'), {value}, {fallback})"


def _truncate_to_long_sql(value: str) -> str:
    return f"if({value} >= -pow(2, 63) AND {value} < pow(2, 63), bigint({value}), NULL)"
