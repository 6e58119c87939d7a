"""One-hot encoding with a vocabulary that can be stored and applied to other rows.

The encoding is sparse: each row lists only its active indicators, so neither rows nor query plans
grow with the vocabulary. Zeros are written only when serializing to CSV.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    element_at,
    expr,
    from_json,
    lit,
    transform,
)

from cargolens.operators.lookups import Lookup, join_lookups
from cargolens.operators.ordering import add_row_numbers
from cargolens.sources.scratch import materialize

_SORT_COLUMNS = ("column_position", "value")


def fit_vocabulary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one `indicator`, named `<column>_<value>`, per distinct non-null value of each column.

    Each column's minimum value is its baseline category and has no indicator.
    """
    categories = materialize(
        rows.unpivot([], list(columns), "column_name", "value").dropna().distinct()
    )
    baselines = categories.groupBy("column_name").agg(F.min("value").alias("value"))
    return categories.join(baselines, ["column_name", "value"], "left_anti").select(
        array_position(lit(list(columns)), col("column_name")).alias("column_position"),
        "column_name",
        "value",
        concat("column_name", lit("_"), "value").alias("indicator"),
    )


def with_positions(vocabulary: DataFrame) -> DataFrame:
    """Add each indicator's 1-based `position`, in the order of `get_indicator_names`."""
    return add_row_numbers(vocabulary, _SORT_COLUMNS, "position")


def encode(rows: DataFrame, columns: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """Add the active `indicators` in column order, omitting null, baseline and unseen values."""
    encoded = _lookup_vocabulary(rows, columns, vocabulary, "indicator", "indicators")
    return encoded.withColumn("indicators", array_compact("indicators"))


def encode_positions(
    rows: DataFrame, columns: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Add `positions`: the position of each column's active indicator, or 0 if it has none."""
    encoded = _lookup_vocabulary(rows, columns, vocabulary, "position", "positions")
    return encoded.withColumn(
        "positions", expr("transform(positions, p -> int(coalesce(p, 0)))")
    )


def get_indicator_names(vocabulary: DataFrame) -> list[str]:
    """Collect the indicator names in CSV header order."""
    return [
        name
        for *_, name in sorted(vocabulary.select(*_SORT_COLUMNS, "indicator").collect())
    ]


def encode_one_hot_csv(positions: str, field_count: int) -> Column:
    """Serialize `field_count` CSV fields as `,0,1,0...`, with 1 at the given positions."""
    return expr(f"""
        aggregate(
            array_remove({positions}, 0),
            struct('' AS text, 0 AS done),
            (line, p) -> struct(
                line.text || repeat(',0', p - line.done - 1) || ',1' AS text, p AS done),
            line -> line.text || repeat(',0', {field_count} - line.done))
    """)


def decode_one_hot_csv(fields: str, indicator_names: Sequence[str]) -> Column:
    """Decode the output of `encode_one_hot_csv` into the names of the fields set to 1."""
    positions = expr(f"""
        aggregate(
            split({fields}, '1'),
            array(0),
            (found, gap) -> found || array(element_at(found, -1) + int(length(gap) div 2) + 1),
            found -> slice(found, 2, size(found) - 2))
    """)
    names_array = from_json(lit(json.dumps(list(indicator_names))), "array<string>")
    return transform(positions, lambda position: element_at(names_array, position))


def _lookup_vocabulary(
    rows: DataFrame,
    columns: Sequence[str],
    vocabulary: DataFrame,
    lookup_column: str,
    output_column: str,
) -> DataFrame:
    """Add an array of the vocabulary's `lookup_column` for each column's value, null if absent."""
    aliases = {column: f"_{column}_{lookup_column}" for column in columns}
    lookups = [
        Lookup(
            vocabulary.filter(col("column_name") == column).select(
                col("value").alias(column), col(lookup_column).alias(alias)
            ),
            [column],
        )
        for column, alias in aliases.items()
    ]
    return join_lookups(rows, *lookups).select(
        *rows.columns, array(*aliases.values()).alias(output_column)
    )
