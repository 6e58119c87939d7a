"""Register stored tables in the Spark catalog so that SQL clients can query them.

The catalog updates one entry at a time, but a dataset's tables must update atomically. Each table is
therefore a fixed view over a single *switch view*, which unions the dataset's current folders with
one struct column per table. The optimizer prunes the other tables' branches from a query.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cargolens.functions.sql_text import sql_literal, quote_identifier
from cargolens.session import run_concurrently


class TableSegment(NamedTuple):
    """A set of a table's Parquet files, restricted to the partitions that match `condition`."""

    location: str
    schema: StructType
    partition_column: str | None = None
    condition: str = "true"


@dataclass(frozen=True)
class Namespace:
    """A catalog database of views and external tables. Changes to it never delete data files."""

    spark: SparkSession
    name: str
    path: str

    def create(self) -> None:
        """Create the database if it does not exist."""
        database = quote_identifier(self.name)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(self.path)}"
        )

    def qualified(self, table: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def define_view(self, view: str, query: str) -> None:
        """Create a view, or alter an existing one in place so that it stays available to readers."""
        command = "ALTER" if self._list("VIEWS", view) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(view)} AS {query}")

    def throw_switch(
        self, switch_view: str, tables: Mapping[str, Sequence[TableSegment]]
    ) -> None:
        """Point the switch view at new segments. Readers see no change until the final statement."""
        self.create()
        self._drop_unused_parts(switch_view)
        branches = [
            self._branch(
                table, list(tables), self._register(switch_view, segment), segment
            )
            for table, segments in tables.items()
            for segment in segments
        ]
        self.define_view(switch_view, " UNION ALL ".join(branches))

    def name_tables(self, switch_view: str, tables: Sequence[str]) -> None:
        """Create any missing per-table views over the switch view."""
        statements = [
            f"CREATE VIEW {self.qualified(table)} WITH SCHEMA EVOLUTION AS "
            f"SELECT {quote_identifier(table)}.* FROM {self.qualified(switch_view)} "
            f"WHERE _table = {sql_literal(table)}"
            for table in set(tables) - self._list("VIEWS", "*")
        ]
        run_concurrently(
            self.spark, [partial(self.spark.sql, statement) for statement in statements]
        )

    def _register(self, switch_view: str, segment: TableSegment) -> str:
        digest = hashlib.sha256(segment.location.encode()).hexdigest()
        name = self.qualified(f"{switch_view}__{digest[:16]}")
        partition_ddl = (
            f"PARTITIONED BY ({segment.partition_column} INT)"
            if segment.partition_column
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({format_columns_ddl(segment.schema)}) "
            f"USING parquet {partition_ddl} LOCATION {sql_literal(segment.location)}"
        )
        if partition_ddl:
            self.spark.catalog.recoverPartitions(name)
        return name

    def _branch(
        self, table: str, tables: Sequence[str], source: str, segment: TableSegment
    ) -> str:
        row_sql = f"struct({', '.join(map(quote_identifier, segment.schema.names))})"
        columns = ", ".join(
            f"{row_sql if t == table else 'NULL'} AS {quote_identifier(t)}"
            for t in tables
        )
        return f"SELECT {sql_literal(table)} AS _table, {columns} FROM {source} WHERE {segment.condition}"

    def _drop_unused_parts(self, switch_view: str) -> None:
        if self._list("VIEWS", switch_view):
            (view_ddl,) = self.spark.sql(
                f"SHOW CREATE TABLE {self.qualified(switch_view)}"
            ).first()
            for name in self._list("TABLES", f"{switch_view}__*"):
                if name not in view_ddl:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _list(self, kind: str, pattern: str) -> set[str]:
        df = self.spark.sql(
            f"SHOW {kind} IN {quote_identifier(self.name)} LIKE {sql_literal(pattern)}"
        )
        return {name for _, name, is_temporary in df.collect() if not is_temporary}


def format_columns_ddl(schema: StructType) -> str:
    """Format a schema as the column list of a CREATE TABLE statement."""
    return ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
