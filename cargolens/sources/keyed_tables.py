"""A merge-on-read table with one row per key that supports upserts without a full rewrite."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from cargolens.functions.sql_text import sql_literal
from cargolens.operators.lookups import can_broadcast, estimate_size_in_bytes
from cargolens.operators.ordering import Ordering, first_per_key
from cargolens.sources.catalog import format_columns_ddl
from cargolens.sources.datasets import Dataset, Draft, Release

# One task sorts a whole bucket, whose rows take about ten times their on-disk size in memory.
BUCKET_BYTES = 2**22

_BASE, _CHANGES = "base", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A table deduplicated by key, keeping the first row by `precedence` and the latest write on ties.

    Each upsert writes only a change set, which is merged with the base table on read. The base is
    bucketed by key, so only the changes and their matching rows are shuffled. Change sets are
    compacted once there are `max_change_sets` of them, and the base is rewritten only when they
    reach a quarter of its size. Upserts are idempotent.
    """

    dataset: Dataset
    keys: Sequence[str]
    precedence: Ordering = ()
    max_change_sets: int = 16

    def replace(self, rows: DataFrame, stored_bytes: int | None = None) -> None:
        """Overwrite the table with rows that have unique keys. `stored_bytes` is a size estimate."""
        draft = self.dataset.rebuild()
        self._write_base(draft, self._tagged(rows, draft), stored_bytes)
        draft.publish()

    def upsert(self, changes_df: DataFrame) -> None:
        """Atomically upsert the changes, which must have one row per key."""
        draft = self.dataset.revise()
        if _BASE in draft.folders:
            draft.append(_CHANGES, self._tagged(changes_df, draft))
        else:
            self._write_base(draft, self._tagged(changes_df, draft))
        if len(draft.publish().folders.get(_CHANGES, ())) >= self.max_change_sets:
            self._compact()

    def read(self) -> DataFrame:
        return self._merged(self.dataset.current()).drop("_key", "_version")

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in a materialized DataFrame, using a single scan."""
        release = self.dataset.current()
        keys_df = self._with_key(lookup_df).select("_key")
        source_dfs = [self._read_base(release, keys_df)]
        source_dfs += [release.read(_CHANGES)] if _CHANGES in release.folders else []
        base_df, *change_dfs = [
            df.join(keys_df, "_key", "semi").select(df.columns) for df in source_dfs
        ]
        matched_df = (
            self._winners(base_df.unionByName(*change_dfs)) if change_dfs else base_df
        )
        return matched_df.drop("_key", "_version")

    def _compact(self) -> None:
        draft = self.dataset.revise()
        changes_df = draft.read(_CHANGES)
        if 4 * estimate_size_in_bytes(changes_df) < estimate_size_in_bytes(
            draft.read(_BASE)
        ):
            draft.write(_CHANGES, self._winners(changes_df))
        else:
            self._write_base(draft, self._merged(draft))
            draft.omit(_CHANGES)
        draft.publish()

    def _merged(self, release: Release) -> DataFrame:
        base_df = release.read(_BASE)
        if _CHANGES not in release.folders:
            return base_df
        changes_df = release.read(_CHANGES)
        if can_broadcast(base_df):
            return self._winners(base_df.unionByName(changes_df))
        changed_keys_df = changes_df.select("_key")
        base_df = self._read_base(release, changed_keys_df)
        matched_df, unmatched_df = (
            base_df.join(changed_keys_df, "_key", how) for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            self._winners(matched_df.unionByName(changes_df))
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, ["_key"], [*self.precedence, desc("_version")])

    def _tagged(self, rows: DataFrame, draft: Draft) -> DataFrame:
        return self._with_key(rows).withColumn("_version", lit(draft.number))

    def _with_key(self, rows: DataFrame) -> DataFrame:
        """Add a single string join key, since joins on nullable or double keys cannot use bucketing."""
        dtypes = dict(rows.dtypes)
        key_exprs = [
            f"{key} + 0D AS {key}" if dtypes[key] == "double" else key
            for key in self.keys
        ]
        return rows.withColumn("_key", expr(f"to_json(struct({', '.join(key_exprs)}))"))

    def _write_base(
        self, draft: Draft, rows: DataFrame, stored_bytes: int | None = None
    ) -> None:
        limit = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(
            1,
            min(
                limit,
                math.ceil(
                    (stored_bytes or estimate_size_in_bytes(rows)) / BUCKET_BYTES
                ),
            ),
        )
        writer = rows.repartition(buckets, "_key").write.bucketBy(buckets, "_key")
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=draft.reserve(_BASE, rows.schema)
            )
        draft.notes["buckets"] = buckets

    def _read_base(self, release: Release, keys_df: DataFrame) -> DataFrame:
        """Read the base table for a join, using bucketing unless `keys_df` can be broadcast."""
        if can_broadcast(keys_df):
            return release.read(_BASE)
        with self._catalog_entry() as table_name:
            self.dataset.spark.sql(
                f"CREATE TABLE {table_name} ({format_columns_ddl(release.schema(_BASE))}) USING parquet "
                f"CLUSTERED BY (_key) INTO {release.notes['buckets']} BUCKETS "
                f"LOCATION {sql_literal(release.location(_BASE))}"
            )
            return self.dataset.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark keeps bucket specs only in the catalog."""
        table_name = f"cargolens_buckets_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.dataset.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
