"""Load, read, reset and restore the star schema warehouse."""

import datetime
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64
from pyspark.sql.types import StructType, TimestampNTZType

from cargolens.errors import ConflictError
from cargolens.operators.dimensions import (
    DIMENSIONS,
    KEY_COLUMNS,
    TIME,
    build_time_dimension,
)
from cargolens.operators.star import (
    FACT_TABLE,
    STAR_TABLES,
    STAR_TYPES,
    VIEW_ATTRIBUTES,
    VIEW_COLUMNS,
    StarSchema,
    build_fact,
    group_by_dimension,
    find_hot_dimension_keys,
)
from cargolens.plans.workspace import Workspace
from cargolens.schemas import RAW_SHIPMENTS, TEXT, build_schema
from cargolens.session import run_concurrently, create_small_dataframe
from cargolens.sources.backups import publish_with_backup
from cargolens.sources.database import Database
from cargolens.sources.datasets import Dataset, Draft, Release

log = logging.getLogger(__name__)

MODELLING_VIEW = "ml_view"


def load(workspace: Workspace, enriched: DataFrame) -> StarSchema:
    """Rebuild the star schema from a stored enriched table and atomically replace the old one.

    The dimensions are built concurrently, each scanning only the columns it needs.
    """
    source_df = enriched.toDF(*[name.lower() for name in enriched.columns])
    builders = {d.name: partial(d.build, source_df) for d in DIMENSIONS}
    builders[TIME] = partial(build_time_dimension, source_df)
    return append_to_star(workspace, workspace.warehouse.rebuild(), builders, source_df)


def append_to_star(
    workspace: Workspace,
    draft: Draft,
    member_builders: Mapping[str, Callable[[], DataFrame]],
    enriched: DataFrame,
) -> StarSchema:
    """Append new dimension members, then fact rows, and publish all eight tables atomically.

    The current release number of the enriched layer is recorded so that the load can be audited.
    """
    loaded_at = datetime.datetime.now(datetime.UTC)
    if enriched_release := workspace.enriched.latest():
        draft.notes["enriched_release"] = enriched_release.number

    def append_members(name: str) -> DataFrame:
        return draft.append(
            name, add_load_timestamp(member_builders[name](), loaded_at)
        )

    dimension_dfs = run_concurrently(
        workspace.spark, [partial(append_members, name) for name in member_builders]
    )
    dimensions = dict(zip(member_builders, dimension_dfs))
    fact_df = draft.append(FACT_TABLE, build_fact(enriched, dimensions))
    return publish_star(workspace, draft, {FACT_TABLE: fact_df, **dimensions})


def publish_star(
    workspace: Workspace, draft: Draft, tables: Mapping[str, DataFrame]
) -> StarSchema:
    """Publish a draft's eight tables, recomputing hot keys if the fact table was rewritten."""
    if len(draft.folders[FACT_TABLE]) == 1:
        draft.notes["dominant_members"] = find_hot_dimension_keys(
            tables[FACT_TABLE], tables
        )
    publish_with_backup(draft, workspace.backup("warehouse"))
    create_modelling_view(workspace)
    return StarSchema(tables, draft.notes.get("dominant_members", {}))


def add_load_timestamp(
    df: DataFrame, loaded_at: datetime.datetime | None = None
) -> DataFrame:
    """Add a `created_at` column with the load timestamp in UTC."""
    loaded_at_utc = (loaded_at or datetime.datetime.now(datetime.UTC)).astimezone(
        datetime.UTC
    )
    iso_timestamp = loaded_at_utc.replace(tzinfo=None).isoformat()
    return df.withColumn("created_at", lit(iso_timestamp).cast(TimestampNTZType()))


def read_star(
    warehouse: Dataset | Release,
    dimensions: Sequence[str] = tuple(KEY_COLUMNS),
    optional: bool = False,
    date_keys: tuple[int, int] | None = None,
) -> StarSchema:
    """Read the fact table and the given dimensions from one release, as a consistent snapshot.

    The fact table must exist. A missing dimension is also an error, or a warning if `optional`.
    `date_keys` is an inclusive (start, end) range used to prune the monthly fact partitions.
    """
    release = warehouse if isinstance(warehouse, Release) else warehouse.current()
    partition_filter = (
        date_keys
        and f"ship_month BETWEEN {date_keys[0] // 100} AND {date_keys[1] // 100}"
    )
    tables = {FACT_TABLE: release.read(FACT_TABLE, partition_filter or "true")}
    for name in dimensions:
        if optional and not release.has(name):
            log.warning("%s is missing; going on without it", name)
        else:
            tables[name] = release.read(name)
    return StarSchema(tables, release.notes.get("dominant_members", {}))


def create_modelling_view(workspace: Workspace) -> None:
    """Expose `StarSchema.modelling_view` to other SQL sessions as a persistent view in `dw`."""
    dw = workspace.dw
    hot_keys = workspace.warehouse.current().notes.get("dominant_members", {})
    joins = [
        _build_join_clause(dw.qualified(d.name), d.key, hot_keys.get(d.key))
        for d in reversed(group_by_dimension(VIEW_ATTRIBUTES))
    ]
    query = f"SELECT {', '.join(VIEW_COLUMNS)} FROM {dw.qualified(FACT_TABLE)} fact {' '.join(joins)}"
    dw.define_view(MODELLING_VIEW, query)


def _build_join_clause(
    table: str, join_key: str, hot_keys: Sequence[tuple[int, int]] | None
) -> str:
    """Build the JOIN clause for a dimension, salting hot keys to reduce skew.

    A hot key gets one salt bucket per 0.1% of fact rows that reference it. Every fact row matches
    exactly one bucket, so the result is correct even if the hot keys came from a different load.
    """
    if not hot_keys:
        return f"JOIN {table} USING ({join_key})"
    bucket_map = (
        f"map({', '.join(f'{key}L, {num_buckets}' for key, num_buckets in hot_keys)})"
    )
    key_list = ", ".join(str(key) for key, _ in hot_keys)

    def bucket_count_sql(column: str) -> str:
        return f"if({column} IN ({key_list}), {bucket_map}[{column}], 1)"

    return f"""
        JOIN (SELECT *, explode(sequence(0L, {bucket_count_sql(join_key)} - 1)) AS copy FROM {table}) by_{join_key}
        ON by_{join_key}.{join_key} = fact.{join_key}
        AND by_{join_key}.copy = pmod(xxhash64(row_id), {bucket_count_sql(f"fact.{join_key}")})
    """


def register_tables(workspace: Workspace) -> None:
    """Register the already published tables in a new session's catalog."""
    staging = (
        workspace.raw,
        workspace.cleaned,
        workspace.quarantine,
        workspace.enriched,
    )
    for dataset in (
        *staging,
        workspace.warehouse,
        workspace.kpi_cube,
        workspace.predictions,
    ):
        if release := dataset.latest():
            dataset.switch_to(release)
            dataset.name_tables(release)
    if workspace.warehouse.latest():
        create_modelling_view(workspace)


def get_table_schema(table: str) -> StructType:
    """Return the schema of a stored warehouse table."""
    audit_columns = {} if table == FACT_TABLE else {"created_at": TimestampNTZType()}
    return build_schema(**STAR_TYPES[table], **audit_columns)


def reset(workspace: Workspace) -> None:
    """Recreate the raw table and the eight star schema tables as empty, and update the catalog.

    `loaded_files` is cleared along with the raw table. Other tables and backups are unaffected.
    """
    raw_draft = workspace.raw.revise()
    _write_empty_tables(
        raw_draft, {"raw": RAW_SHIPMENTS, "loaded_files": build_schema(file_name=TEXT)}
    )
    raw_draft.publish(rebuilt_at=time.time(), run_id=None)
    publish_empty_star(workspace)


def publish_empty_star(workspace: Workspace) -> None:
    draft = workspace.warehouse.rebuild()
    _write_empty_tables(draft, {name: get_table_schema(name) for name in STAR_TABLES})
    draft.publish()
    create_modelling_view(workspace)


def _write_empty_tables(draft: Draft, schemas: Mapping[str, StructType]) -> None:
    spark = draft.dataset.spark
    empty_tables = {
        name: create_small_dataframe(spark, [], schema)
        for name, schema in schemas.items()
    }
    run_concurrently(
        spark, [partial(draft.write, *table) for table in empty_tables.items()]
    )


def restore_from_backup(workspace: Workspace, backup: Dataset) -> StarSchema:
    """Restore the star schema from a backup, verifying checksums before publishing."""
    backup_star = read_star(backup)
    draft = workspace.warehouse.rebuild()
    copy_tasks = [
        partial(draft.write, name, df) for name, df in backup_star.tables.items()
    ]
    restored_star = StarSchema(
        dict(zip(backup_star.tables, run_concurrently(workspace.spark, copy_tasks)))
    )
    if _compute_checksums(backup_star) != _compute_checksums(restored_star):
        raise ConflictError(
            f"the restored tables differ from the backup in {backup.path}"
        )
    notes = backup.current().notes
    draft.publish(
        **notes if workspace.enriched.latest() else notes | {"enriched_release": None}
    )
    create_modelling_view(workspace)
    return restored_star


def compare_stars(original: StarSchema, copy: StarSchema) -> DataFrame:
    """Return, per table, the copy's row and null counts and the number of rows on only one side."""

    def compare_table(name: str) -> DataFrame:
        columns = original.tables[name].columns
        null_count = sum(
            (col(column).isNull().cast("int") for column in columns), lit(0)
        )
        in_copy = col("in_copy")
        return (
            original.tables[name]
            .withColumn("in_copy", lit(False))
            .unionByName(copy.tables[name].withColumn("in_copy", lit(True)))
            .groupBy(*columns)
            .agg(
                count_if(in_copy).alias("copied"), count_if(~in_copy).alias("original")
            )
            .agg(
                lit(name).alias("table_name"),
                F.sum("copied").alias("row_count"),
                F.sum(col("copied") * null_count).alias("null_cells"),
                F.sum(F.abs(col("copied") - col("original"))).alias("differing_rows"),
            )
        )

    return reduce(DataFrame.unionByName, map(compare_table, original.tables)).fillna(0)


def publish_to_database(workspace: Workspace, database: Database) -> None:
    """Overwrite the eight star schema tables in a relational database with the current release."""
    database.replace_tables(read_star(workspace.warehouse).tables)


def _compute_checksums(star: StarSchema) -> set[tuple]:
    """Compute each table's row count and sum of row hashes in a single scan, without sorting."""
    checksum_dfs = [
        df.agg(
            lit(name), count("*"), F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))
        )
        for name, df in star.tables.items()
    ]
    return {tuple(row) for row in reduce(DataFrame.union, checksum_dfs).collect()}
