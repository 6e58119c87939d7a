"""Read and write CSV exports in a landing folder.

An export is either a single file or a `file_name=<name>` folder whose numbered part files hold its
lines in order. The second form allows very large exports to be written in parallel. An export's
`file_name` is its path relative to the landing folder. Exports must be fully written before a job
scans the folder.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)

from cargolens.errors import MissingDataError
from cargolens.operators import ingestion
from cargolens.operators.ordering import add_presorted_row_numbers
from cargolens.sources.files import FILE_STREAM_OPTIONS, Folder

_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_PART_FILE_PATTERN = r"file_name=([^/]*)/[^/]*\z"
_URI_PREFIX_PATTERN = r"^[^:]+:(?://[^/]*)?"
_GLOB_CHARACTER_PATTERN = r"[\\*?\[\]{}]"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def land_exports(lines_df: DataFrame, folder: str) -> None:
    """Write (`file_name`, `line_id`, `line_text`) rows to a landing folder as CSV text."""
    line = col("line_text")
    # Readers strip a trailing carriage return as part of the line ending, so double it to preserve it.
    escaped_line = when(line.endswith("\r"), concat(line, lit("\r"))).otherwise(line)
    (
        lines_df.repartitionByRange("file_name", "line_id")
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", escaped_line)
        .write.mode("append")
        .partitionBy("file_name")
        .text(folder, lineSep="\n")
    )


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` and `file_name` of every file in the folder without opening any of them."""
    if not Folder(spark, folder).exists():
        raise MissingDataError(f"there is no export at {folder}")
    files_df = spark.read.format("binaryFile").options(**_READ_OPTIONS).load(folder)
    return files_df.select("path", _export_name(spark, folder).alias("file_name"))


def read_lines(
    spark: SparkSession, folder: str, paths: Sequence[str] = ()
) -> DataFrame:
    """Read the lines of all exports in a folder, or only of the files in `paths`.

    The `split` column identifies the file and input split that each line was read from.
    """
    path = col("_metadata.file_path")
    # Sort by path length first so that part 100000 comes after part 99999.
    split = struct(
        length(path).alias("length"), path, col("_metadata.file_block_start")
    )
    escaped_paths = [
        re.sub(_GLOB_CHARACTER_PATTERN, r"\\\g<0>", name) for name in paths or [folder]
    ]
    text_df = spark.read.format("text").options(**_READ_OPTIONS).load(escaped_paths)
    return text_df.select(*_line_columns(spark, folder), split.alias("split"))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream export lines from a folder, picking up new files as they arrive."""
    options = {
        **_READ_OPTIONS,
        **FILE_STREAM_OPTIONS,
        "maxFilesPerTrigger": str(files_per_batch),
    }
    text_df = spark.readStream.format("text").options(**options).load(folder)
    return text_df.select(*_line_columns(spark, folder))


def parse_export_lines(
    lines_df: DataFrame, first_row_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Parse the output of `read_lines` into raw rows and rejected lines.

    Rows are numbered by export name and file order. Each split is read once, in order, by a single
    task, so numbering needs no shuffle. Rejected lines sort last to keep valid row IDs contiguous.
    """
    sorted_df = (
        ingestion.classify_lines(lines_df)
        .withColumn("position", monotonically_increasing_id())
        .sortWithinPartitions("rejected", "position")
        .drop("position")
    )
    df = add_presorted_row_numbers(
        sorted_df, ["rejected", "file_name", "split"], "row_id", first_row_id
    )
    parsed_df = ingestion.parse_lines(
        df.filter("NOT rejected").select("row_id", "line_text")
    )
    return parsed_df, df.filter("rejected").select("file_name", "line_text")


def _line_columns(spark: SparkSession, folder: str) -> list[Column]:
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return [
        _export_name(spark, folder).alias("file_name"),
        stripped_line.alias("line_text"),
    ]


def _export_name(spark: SparkSession, folder: str) -> Column:
    """Return the export's path relative to `folder`, or its name if `folder` is the export itself."""
    depth = (
        re.sub(_URI_PREFIX_PATTERN, "", Folder(spark, folder).path)
        .rstrip("/")
        .count("/")
    )
    landing_pattern = (
        f"{_URI_PREFIX_PATTERN}(?:/(?!{_PART_FILE_PATTERN})[^/]+){{0,{depth}}}/"
    )
    relative_path = regexp_replace("_metadata.file_path", landing_pattern, "")
    part_pattern = f"^(.*/)?{_PART_FILE_PATTERN}"
    # The path is URI-encoded and partition values are also escaped, so decode the name twice.
    parents, name = (
        _url_decode(regexp_extract(relative_path, part_pattern, group))
        for group in (1, 2)
    )
    multipart_name = concat(
        parents, replace(_url_decode(name), lit(_HIVE_DEFAULT_PARTITION))
    )
    return when(relative_path.rlike(part_pattern), multipart_name).otherwise(
        _url_decode(relative_path)
    )


def _url_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
