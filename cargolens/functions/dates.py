"""Date expressions that are independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cargolens.functions.sql_text import sql_literal

_YEAR = r"((?!0000)[0-9]{4})"
_END_OF_DATE = r"(?:[ T+]|\z)"
_ISO_DATE = sql_literal(rf"^ *{_YEAR}-[0-9]{{2}}-[0-9]{{2}}{_END_OF_DATE}")
_MONTH_FIRST = sql_literal(
    rf"(?s)^ *([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR}{_END_OF_DATE}.*"
)


def parse_date_prefix(text: str) -> Column:
    """Parse a leading yyyy-MM-dd or M/d/yyyy date from a string, or return null.

    Any trailing time or UTC offset is ignored, so it never shifts the date.
    """
    return expr(f"""
        try_cast(CASE
            WHEN {text} RLIKE {_ISO_DATE} THEN left(ltrim({text}), 10)
            WHEN {text} RLIKE {_MONTH_FIRST} THEN regexp_replace({text}, {_MONTH_FIRST}, '$3-$1-$2')
        END AS DATE)
    """)


def date_key(date: str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return expr(f"year({date}) * 10000 + month({date}) * 100 + day({date})")


def python_date_to_key(date: datetime.date) -> int:
    """Convert a Python date to a yyyyMMdd integer key, matching `date_key`."""
    return date.year * 10000 + date.month * 100 + date.day


def from_date_key(key: str) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return expr(f"make_date(int({key} / 10000), int({key} / 100) % 100, {key} % 100)")


def format_year_month(date: str) -> Column:
    """Format a date as yyyy-MM."""
    return expr(f"left(string({date}), 7)")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")
