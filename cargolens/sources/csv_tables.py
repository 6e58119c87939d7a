"""Read and write standard CSV tables with a header, for exchanging data with other tools."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from cargolens.errors import MissingDataError
from cargolens.functions.numbers import nullify_non_finite
from cargolens.sources.files import Folder

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Make the CSV writer emit preformatted lines unchanged, provided they contain no control characters.
_RAW_LINE_OPTIONS = {
    **_CSV_OPTIONS,
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x03",
    "lineSep": "\n",
}


def write_lines(lines_df: DataFrame, path: str, column_names: Sequence[str]) -> None:
    """Write a column of preformatted numeric CSV lines, with a header in each part file.

    Spark sees a single column, so the header can have any number of column names, including names
    that differ only by case.
    """
    header = _format_header(column_names)
    if header.isprintable():
        lines_df.toDF(header).write.options(**_RAW_LINE_OPTIONS).csv(path)
        return
    is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
    output_df = lines_df.toDF("line").select(
        concat_ws("\n", when(is_first_in_partition, header), "line")
    )
    output_df.write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")


def read_lines(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read the output of `write_lines` into a `line` column, excluding header lines."""
    lines_df = spark.read.text(path, lineSep="\n").toDF("line")
    return lines_df.filter(~col("line").isin(_format_header(column_names).split("\n")))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV table. A schema is applied by position; without one, types are inferred.

    `multi_line` allows line breaks inside fields, but makes the files non-splittable.
    """
    if not Folder(spark, path).exists():
        raise MissingDataError(f"there is no CSV table at {path}")
    reader = spark.read.options(**_CSV_OPTIONS)
    return nullify_non_finite(
        reader.csv(path, schema, inferSchema=not schema, multiLine=multi_line)
    )


def _format_header(column_names: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(column_names)
    return buffer.getvalue().removesuffix("\r\n")
