"""Test corpus builders and brute-force reference implementations. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cargolens.llm import queries
from cargolens.llm.tables import SCHEMAS
from cargolens.session import create_small_dataframe
from tests.comparison import SPARK_TYPES, assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  ONE  ",
    "Two words",
    "same same same same same same same",
    "Ärger im Büro\x1cİ 𝒳 😀 nul\x00inside é",
    "it's <|endoftext|> they'll  say\n\n\n 12,345.6 ",
    "word " * 30_000 + "end",
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in ["_row", "a.b", *names.split()]}
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty; short rows are null-padded."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_documents(data_dir: str) -> dict[int, dict]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def assert_query_matches_sql(
    spark: SparkSession, query_name: str, data_dir: str
) -> None:
    actual_df = getattr(queries, query_name)(spark, data_dir)
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        expected = connection.sql(queries.statement(query_name))
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual_df, expected.fetchall())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def extract_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def random_words(rng: random.Random, length: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]
