"""Strict parsing of untrusted JSON that never coerces strings to numbers or raises on bad input.

Values are parsed as strings, one nesting level at a time, so results do not depend on session
settings. Every JSON string is first prefixed with a marker to distinguish the string "5" from the
number 5. For duplicate keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline

from cargolens.functions.numbers import finite_or_null
from cargolens.functions.sql_text import sql_literal, quote_identifier

_MARK = "s"
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def with_json_object(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Add a JSON document column, null unless `text` is exactly one well-formed JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    array's second element only if the object spans the entire input.
    """
    sentinel = f"string(xxhash64({text}))"
    is_object = f"{text} RLIKE " + sql_literal(r"^\s*\{")
    marked_json = f"""regexp_replace({text}, {sql_literal(_STRING)}, '"{_MARK}$1')"""
    wrapped_json = (
        f"if({is_object}, concat('[', {marked_json}, ',', {sentinel}, ']'), NULL)"
    )
    # The generator blocks predicate pushdown, so downstream filters cannot repeat the parsing.
    parsed = expr(
        f"explode(array(from_json({wrapped_json}, 'array<string>', {_STRICT})))"
    )
    validated = expr(
        f"if(get({output_col}, 1) = {sentinel}, get({output_col}, 0), NULL)"
    )
    return df.withColumn(output_col, parsed).withColumn(output_col, validated)


def with_json_members(
    df: DataFrame, document: str, *path: str | int, **keys: str
) -> DataFrame:
    """Extract members of the object at `path` into JSON document columns in a single pass.

    `keys` maps each output column name to its key in the object.
    """
    schema = sql_literal(
        ", ".join(f"{quote_identifier(_MARK + key)} string" for key in keys.values())
    )
    members = expr(f"from_json({_extract_path(document, path)}, {schema})")
    return df.select("*", inline(array(members)).alias(*keys))


def json_number(document: str, *path: str | int) -> Column:
    """Extract the number at a path of keys and array indices as a double; null for other types."""
    return finite_or_null(f"try_cast({_extract_path(document, path)} AS DOUBLE)")


def json_string(document: str, *path: str | int) -> Column:
    """Extract the string at a path of keys and array indices; null for other types."""
    value = _extract_path(document, path)
    return expr(f"if(startswith({value}, '{_MARK}'), substr({value}, 2), NULL)")


def _extract_path(value: str, path: Sequence[str | int]) -> str:
    for segment in path:
        if isinstance(segment, int):
            value = f"get(from_json({value}, 'array<string>'), {segment})"
        else:
            key = quote_identifier(_MARK + segment)
            value = f"from_json({value}, {sql_literal(f'{key} string')}).{key}"
    return value
