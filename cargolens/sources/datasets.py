"""Publish a group of Parquet tables atomically.

Each job writes to its own folder, then commits a small numbered manifest that lists the folders of
every table. Readers use the latest manifest. A failed job therefore has no effect on readers, and
published files are never overwritten or deleted.

    <dataset>/releases/1.json, 2.json, ...
    <dataset>/<draft id>/<table>/part-*.snappy.parquet
"""

import copy
import datetime
import json
import re
import time
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType, StructType

from cargolens.errors import MissingDataError
from cargolens.sources.catalog import Namespace, TableSegment
from cargolens.sources.files import Folder

MAX_FOLDERS = 16

_DRAFT_NAME_PATTERN = re.compile(r"\d{8}T\d{12}-[0-9a-f]{8}")


class Partitioning(NamedTuple):
    """A partition spec: an integer partition `column` computed by the SQL expression `rule`.

    If `sorted_by` is set, each partition is also rebalanced into a few files sorted by that column.
    """

    column: str
    rule: str
    sorted_by: str | None = None


@dataclass(frozen=True)
class Release:
    """An immutable snapshot of a dataset that stays readable after later releases are published.

    `partitions` holds each partitioned table's partition `column` and, for each folder, the
    partition values `replaced` by later writes.
    """

    dataset: "Dataset"
    number: int
    folders: dict[str, list[str]]
    schemas: dict[str, dict]
    notes: dict[str, Any]
    partitions: dict[str, dict] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        """Return whether the entry belongs to this release and all of its folders exist."""
        drafts = self.folders.get(name)
        return bool(drafts) and all(
            self.dataset.folder.exists(f"{d}/{name}") for d in drafts
        )

    def location(self, name: str) -> str:
        """Return the entry's path, or a glob if it spans multiple folders."""
        drafts = self._drafts(name)
        draft_glob = drafts[0] if len(drafts) == 1 else "{" + ",".join(drafts) + "}"
        return f"{self.dataset.path}/{draft_glob}/{name}"

    def follows(self, source: "Release | None") -> bool:
        """Return whether this dataset was rebuilt at least as recently as its upstream `source`."""
        return source is None or self.notes["rebuilt_at"] >= source.notes["rebuilt_at"]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.schemas[table])

    def parts(self, table: str) -> list[TableSegment]:
        if not (partition_info := self.partitions.get(table)):
            return [TableSegment(self.location(table), self.schema(table))]
        column, segments = partition_info["column"], []
        for draft in self._drafts(table):
            filters = [
                f"{column} != {value}"
                for value in partition_info["replaced"].get(draft, ())
            ]
            folder = f"{self.dataset.path}/{draft}/{table}"
            segments.append(
                TableSegment(
                    folder, self.schema(table), column, " AND ".join(filters) or "true"
                )
            )
        return segments

    def read(self, table: str, partitions: str = "true") -> DataFrame:
        """Read a table. If it is partitioned, prune it using the SQL predicate `partitions`."""

        def read_segment(segment: TableSegment) -> DataFrame:
            reader = self.dataset.spark.read
            if not segment.partition_column:
                return reader.schema(segment.schema).parquet(segment.location)
            stored_schema = StructType([*segment.schema]).add(
                segment.partition_column, IntegerType()
            )
            df = reader.schema(stored_schema).parquet(segment.location)
            return df.filter(f"{segment.condition} AND ({partitions})").drop(
                segment.partition_column
            )

        return reduce(DataFrame.union, map(read_segment, self.parts(table)))

    def _drafts(self, name: str) -> list[str]:
        if not self.has(name):
            raise MissingDataError(f"{name} is missing from {self.dataset.path}")
        return self.folders[name]


@dataclass(frozen=True)
class Draft(Release):
    """An uncommitted release. Different entries may be written in parallel."""

    name: str = field(default_factory=lambda: _generate_draft_name())

    def reserve(self, name: str, schema: StructType | None = None) -> str:
        """Register an entry and return its output path. Pass `schema` only for Parquet tables."""
        self.folders[name] = [self.name]
        if schema:
            self.schemas[name] = schema.jsonValue()
        return f"{self.dataset.path}/{self.name}/{name}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a table's schema and rows, and return the stored table."""
        self.partitions.pop(table, None)
        if partition_spec := self.dataset.partitioning.get(table):
            self.partitions[table] = {"column": partition_spec.column, "replaced": {}}
        return self._add_folder(table, rows, earlier=[])

    def append(
        self, table: str, rows: DataFrame, replacing: Collection[int] = ()
    ) -> DataFrame:
        """Append rows without rewriting the table, creating it if needed, and return the full table.

        The new rows replace the partitions listed in `replacing`. Once a table reaches
        `MAX_FOLDERS`, its newer, smaller folders are compacted together with the new rows.
        """
        existing_folders = self.folders.get(table)
        if not existing_folders or replacing and table not in self.partitions:
            return self.write(table, rows)
        if replacing:
            replaced = self.partitions[table]["replaced"]
            self.partitions[table]["replaced"] = {
                draft: sorted({*replaced.get(draft, ()), *replacing})
                for draft in existing_folders
            }
        rows = rows.select(*self.schema(table).names)
        num_retained = self._folders_to_keep(table)
        if folders_to_compact := existing_folders[num_retained:]:
            rows = (
                replace(self, folders={table: folders_to_compact})
                .read(table)
                .union(rows)
            )
        return self._add_folder(table, rows, existing_folders[:num_retained])

    def omit(self, table: str) -> None:
        """Exclude a table inherited from the previous release."""
        del self.folders[table], self.schemas[table]

    def publish(self, **notes: Any) -> Release:
        """Commit the draft atomically. Fails if another job has published since it was created.

        If the catalog update fails, the release is withdrawn to keep file and SQL readers consistent.
        """
        manifest = {
            "folders": self.folders,
            "schemas": self.schemas,
            "partitions": self.partitions,
            "notes": {**self.notes, **self.dataset.stamp, **notes},
        }
        self.dataset.folder.create_text(
            _release_file(self.number), json.dumps(manifest, indent=1)
        )
        release = Release(self.dataset, self.number, **manifest)
        try:
            self.dataset.switch_to(release)
        except Exception as error:
            self.dataset.folder.create_text(
                _withdrawal_file(self.number), type(error).__name__
            )
            raise
        self.dataset.name_tables(release)
        return release

    def _add_folder(self, table: str, rows: DataFrame, earlier: list[str]) -> DataFrame:
        folder = self.reserve(table, rows.schema)
        partition_col = None
        if table in self.partitions:
            partition_col, partition_expr, sort_col = self.dataset.partitioning[table]
            rows = rows.withColumn(partition_col, expr(partition_expr).cast("int"))
            if sort_col:
                rows = rows.hint("rebalance", partition_col).sortWithinPartitions(
                    partition_col, sort_col
                )
        rows.write.parquet(folder, partitionBy=partition_col, compression="snappy")
        self.folders[table] = [*earlier, self.name]
        return self.read(table)

    def _folders_to_keep(self, table: str) -> int:
        """Return how many of the oldest folders to exclude from compaction.

        To limit write amplification, folders are retained while each is larger than all newer ones
        combined, up to half of `MAX_FOLDERS`.
        """
        drafts = self.folders[table]
        if len(drafts) < MAX_FOLDERS:
            return len(drafts)
        sizes = [self.dataset.folder.size(f"{draft}/{table}") for draft in drafts]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return min(next(compactable_indices, len(drafts)), MAX_FOLDERS // 2)


class Dataset:
    """A group of tables versioned together. `stamp` is metadata added to every release's `notes`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        namespace: Namespace | None = None,
        stamp: Mapping[str, Any] | None = None,
        partitioning: Mapping[str, Partitioning] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.namespace = namespace
        self.stamp = stamp or {}
        self.partitioning = partitioning or {}
        self._switch = f"_{self.path.rpartition('/')[2]}"

    def latest(self) -> Release | None:
        """Return the current release, or None if nothing has been published."""
        return self.before(self._latest_number() + 1)

    def before(self, number: int) -> Release | None:
        """Return the latest release before `number`, skipping withdrawn releases."""
        for previous_number in reversed(range(1, number)):
            if not self.folder.exists(_withdrawal_file(previous_number)):
                return self.release(previous_number)
        return None

    def release(self, number: int) -> Release:
        """Load a release by its 1-based number."""
        return Release(
            self, number, **json.loads(self.folder.read_text(_release_file(number)))
        )

    def current(self) -> Release:
        """Return the current release, or raise `MissingDataError` if there is none."""
        if release := self.latest():
            return release
        raise MissingDataError(f"nothing has been published in {self.path}")

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    def history(self, notes: str) -> DataFrame:
        """Return one row of metadata per release. `notes` is a DDL string of the fields to read."""
        reader = self.spark.read.schema(f"notes struct<{notes}>").option(
            "pathGlobFilter", "*.json"
        )
        return reader.json(f"{self.path}/releases", multiLine=True).select("notes.*")

    def store(self, table: str, rows: DataFrame) -> DataFrame:
        """Publish a single-table release and return the stored table."""
        draft = self.rebuild()
        stored_df = draft.write(table, rows)
        draft.publish()
        return stored_df

    def rebuild(self) -> Draft:
        """Start an empty draft, recording the current time as `rebuilt_at` in its `notes`."""
        return Draft(
            self, self._latest_number() + 1, {}, {}, {"rebuilt_at": time.time()}
        )

    def revise(self) -> Draft:
        """Start a draft that inherits the current release's tables and metadata."""
        draft = self.rebuild()
        if not (base := self.before(draft.number)):
            return draft
        inherited_state = copy.deepcopy(
            (base.folders, base.schemas, base.notes, base.partitions)
        )
        return Draft(self, draft.number, *inherited_state)

    def switch_to(self, release: Release) -> None:
        """Point all of the dataset's catalog views at a release, if it has a namespace."""
        if self.namespace and release.schemas:
            segments_by_table = {
                table: release.parts(table) for table in release.schemas
            }
            self.namespace.throw_switch(self._switch, segments_by_table)

    def name_tables(self, release: Release) -> None:
        """Create any missing catalog views for the release's tables."""
        if self.namespace and release.schemas:
            self.namespace.name_tables(self._switch, list(release.schemas))

    def obsolete_folders(self, keep: int = 2) -> list[str]:
        """List the folders not referenced by the last `keep` releases, including failed drafts.

        Folders newer than every referenced folder are excluded, as they may belong to a running job.
        """
        referenced, release = set(), self.latest()
        for _ in range(max(1, keep)):
            if release:
                referenced.update(*release.folders.values())
                release = self.before(release.number)
        if not referenced:
            return []
        unreferenced = (
            set(filter(_DRAFT_NAME_PATTERN.fullmatch, self.folder.names())) - referenced
        )
        cutoff = max(map(_get_draft_timestamp, referenced))
        return [
            f"{self.path}/{name}"
            for name in sorted(unreferenced)
            if _get_draft_timestamp(name) < cutoff
        ]

    def _latest_number(self) -> int:
        """Return the highest release number, or 0 if there are no releases.

        Release numbers are contiguous, so an exponential search avoids a directory listing.
        """
        number, step = 0, 1
        while step:
            if self.folder.exists(_release_file(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        return number


def _release_file(number: int) -> str:
    return f"releases/{number}.json"


def _withdrawal_file(number: int) -> str:
    return f"releases/{number}.withdrawn"


def _generate_draft_name() -> str:
    return (
        f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )


def _get_draft_timestamp(draft_name: str) -> str:
    return draft_name.partition("-")[0]
