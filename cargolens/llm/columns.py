"""Helpers that prevent name collisions between input columns and an operator's working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from cargolens.functions.sql_text import quote_identifier


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return col(quote_identifier(name))


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a `_row` struct and add the working columns alongside it."""
    aliased_cols = [expr.alias(name) for name, expr in working_cols.items()]
    return rows.select(struct("*").alias("_row"), *aliased_cols)


def unpack_row(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack `_row` and append `result_cols`, which replace input columns of the same name."""
    input_cols = [
        name
        for name in packed_df.schema["_row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *[col("_row")[name].alias(name) for name in input_cols], *result_cols
    )
