"""Parse the text lines of CSV exports (`file_name`, `line_text`) into typed source rows.

All functions except `infer_types` are stateless, so they support both batch and streaming input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, posexplode, when

from cargolens.functions.csv_fields import (
    DECIMAL,
    INTEGER,
    is_valid_record,
    is_well_quoted,
    parse_record,
    replace_null_tokens,
)
from cargolens.functions.numbers import nullify_non_finite
from cargolens.schemas import (
    DOUBLE,
    INT,
    SOURCE_COLUMNS,
    SOURCE_TYPES,
    TEXT,
    build_schema,
)
from cargolens.session import create_small_dataframe

HEADER = ",".join(SOURCE_COLUMNS)


def is_data_line() -> Column:
    """Check that a line is neither empty nor a header. Other lines are skipped silently."""
    return ~col("line_text").isin("", HEADER)


def matches_schema() -> Column:
    """Check that a line has valid quoting, no extra fields and no text in a numeric field."""
    return is_valid_record(
        col("line_text"), [data_type == DOUBLE for data_type in SOURCE_TYPES.values()]
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_data_line() & matches_schema())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines, flagging those that fail schema validation as `rejected`."""
    return lines.filter(is_data_line()).withColumn("rejected", ~matches_schema())


def explain_rejections(lines: DataFrame) -> DataFrame:
    """Return the lines that fail schema validation, with the first rejection reason in `fault`."""
    line = col("line_text")
    rejection_reason = (
        when(~is_well_quoted(line), "bad_quote")
        .when(~_has_source_layout(), "too_many_fields")
        .otherwise("text_in_number_field")
    )
    return lines.filter(is_data_line() & ~matches_schema()).withColumn(
        "fault", rejection_reason
    )


def parse_lines(valid_lines: DataFrame) -> DataFrame:
    """Replace `line_text` with the typed source columns. A null line yields null in all of them."""
    record = parse_record(col("line_text"), build_schema(**SOURCE_TYPES))
    rows = valid_lines.select("*", inline(array(record))).drop("line_text")
    string_columns = {
        name: replace_null_tokens(name)
        for name, data_type in SOURCE_TYPES.items()
        if data_type == TEXT
    }
    return nullify_non_finite(rows.withColumns(string_columns))


def infer_types(lines: DataFrame) -> DataFrame:
    """Count each source column's null, integer, decimal and text values, and infer its type.

    A numeric column inferred as 'string' reveals schema drift before any line is rejected.
    """
    column_count = len(SOURCE_COLUMNS)
    line = col("line_text")
    value = col("value")
    value_type = col("kind")
    record = parse_record(line, build_schema(**dict.fromkeys(SOURCE_COLUMNS, TEXT)))
    classified_values = (
        lines.filter(is_data_line() & _has_source_layout())
        .select(inline(array(record)))
        .select(posexplode(array(*SOURCE_COLUMNS)).alias("index", "value"))
        .select(
            "index",
            when(replace_null_tokens("value").isNull(), "nulls")
            .when(value.rlike(rf"^{INTEGER}\z"), "integers")
            .when(value.rlike(rf"^{DECIMAL}\z"), "decimals")
            .otherwise("texts")
            .alias("kind"),
        )
    )
    column_placeholders = create_small_dataframe(
        lines.sparkSession,
        [(i, None) for i in range(column_count)],
        build_schema(index=INT, kind=TEXT),
    )
    value_types = ("nulls", "integers", "decimals", "texts")
    only_integers = (col("integers") > 0) & (col("nulls") + col("decimals") == 0)
    return (
        classified_values.unionByName(column_placeholders)
        .groupBy("index")
        .agg(*[count_if(value_type == name).alias(name) for name in value_types])
        .select(
            lit(list(SOURCE_COLUMNS))[col("index")].alias("column_name"),
            (col("index") + 1).alias("position"),
            *value_types,
            when(col("texts") > 0, "string")
            .when(only_integers, "bigint")
            .otherwise("double")
            .alias("inferred_type"),
        )
    )


def _has_source_layout() -> Column:
    """Check quoting and field count like `matches_schema`, but allow any text in any field."""
    return is_valid_record(col("line_text"), [False] * len(SOURCE_COLUMNS))
