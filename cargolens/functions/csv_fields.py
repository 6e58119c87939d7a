"""Strict validation and parsing of CSV lines.

Spark's CSV reader repairs stray quotes and accepts numbers such as ' 12' or '1f'. Such malformed
export lines must be rejected, so each line is validated against a regex before it is parsed.
Fields may be double-quoted, with inner quotes doubled; a backslash is not an escape character.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    from_csv,
    from_json,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cargolens.functions.sql_text import sql_literal, sql_in, quote_identifier

# Tokens that represent null in an export, in addition to the empty field.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None")

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_ANY_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_NUMBER_OR_NULL = f"(?:{DECIMAL}|{'|'.join(NULL_TOKENS)}|)"
_NUMBER_FIELD = f'{_NUMBER_OR_NULL}|"{_NUMBER_OR_NULL}"'


def is_well_quoted(line: Column) -> Column:
    """Check that a line has no stray or unclosed quotes."""
    return line.rlike(rf"^(?>{_ANY_FIELD})(?:,(?>{_ANY_FIELD}))*+\z")


def is_valid_record(line: Column, numeric_flags: Sequence[bool]) -> Column:
    """Check that a line is correctly quoted and matches the expected field layout.

    `numeric_flags` marks the fields that must be a decimal number or null. Trailing fields may
    be omitted.
    """
    *field_patterns, last_pattern = [
        _NUMBER_FIELD if is_numeric else _ANY_FIELD for is_numeric in numeric_flags
    ]
    prefix_pattern = "".join(
        rf"(?>(?:{pattern})(?:,|\z))" for pattern in field_patterns
    )
    return line.rlike(rf"^{prefix_pattern}(?:{last_pattern})\z")


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a line that passes `is_valid_record` into a struct. Omitted fields are null."""
    # Spark's CSV parser uses these two characters as sentinels and would truncate the line.
    has_sentinel = line.contains("\x00") | line.contains("\uffff")
    parsed = from_csv(line, schema.simpleString(), {"escape": '"'})
    return when(has_sentinel, _parse_record_with_regex(line, schema)).otherwise(parsed)


def _parse_record_with_regex(line: Column, schema: StructType) -> Column:
    """Parse a line with the validation regex, which is exact but slower than `from_csv`."""

    def unquote(field: Column) -> Column:
        return replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))

    padded = concat(line, lit("," * len(schema)))
    fields = regexp_extract_all(padded, lit(f"({_ANY_FIELD}),"))
    names = expr(f"array({', '.join(map(sql_literal, schema.names))})")
    field_map = map_from_arrays(
        names, transform(F.slice(fields, 1, len(schema)), unquote)
    )
    string_schema = ", ".join(
        f"{quote_identifier(name)} string" for name in schema.names
    )
    return from_json(to_json(field_map), string_schema).try_cast(schema)


def replace_null_tokens(text: str) -> Column:
    return expr(f"if({sql_in(text, ('', *NULL_TOKENS))}, NULL, {text})")
