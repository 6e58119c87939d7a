"""Order-dependent operations that never shuffle all rows of a table or key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cargolens.operators.lookups import join_on, flag_bloom_candidates
from cargolens.schemas import BIGINT, build_schema
from cargolens.session import create_small_dataframe
from cargolens.sources.scratch import materialize

Ordering = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key, ranked from 1. Null keys are treated as equal.

    Spark also applies the limit before the shuffle, so each task contributes at most `limit` rows
    per key, even for skewed keys.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering = ("row_id",)
) -> DataFrame:
    """Return the first row per key. Nulls are not filled from later rows."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_wide_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `first_per_key` to wide, materialized rows, shuffling only potential duplicates."""
    duplicate_keys_df = materialize(
        df.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    flagged_df = flag_bloom_candidates(df, duplicate_keys_df, keys, "_repeated")
    deduplicated_df = first_per_key(flagged_df.filter("_repeated"), keys)
    return (
        flagged_df.filter("NOT _repeated")
        .unionByName(deduplicated_df)
        .drop("_repeated")
    )


def get_max_row_id(df: DataFrame) -> int | None:
    """Return the maximum `row_id`, or None if the DataFrame is empty."""
    return df.agg(F.max("row_id")).first()[0]


def add_row_numbers(
    df: DataFrame, order_by: Ordering, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in a total order, using a distributed range sort."""
    sorted_df = df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    return add_presorted_row_numbers(sorted_df, ["_range"], output_col, start).drop(
        "_range"
    )


def add_presorted_row_numbers(
    df: DataFrame, run_keys: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers to presorted rows without shuffling them.

    A run is a contiguous block of rows within one partition, such as a file split or a sorted
    range; the non-null `run_keys` identify and order the runs. Each row's position in its
    partition is materialized first so that task retries cannot change it. Only one offset per run
    is collected and broadcast, which is less than Spark's own metadata for each split or task.
    """
    indexed_df = materialize(df.withColumn("_place", monotonically_increasing_id()))
    run_stats = indexed_df.groupBy(*run_keys).agg(F.min("_place"), count("*")).collect()

    offsets, next_number = [], start
    for *key_values, first_position, row_count in sorted(run_stats):
        offsets.append((*key_values, next_number - first_position))
        next_number += row_count

    if len(offsets) == 1:
        with_offset_df = indexed_df.withColumn("_shift", lit(offsets[0][-1]))
    else:
        schema = build_schema(
            **{key: df.schema[key].dataType for key in run_keys}, _shift=BIGINT
        )
        offsets_df = create_small_dataframe(df.sparkSession, offsets, schema)
        with_offset_df = join_on(indexed_df, broadcast(offsets_df), run_keys, "left")
    return with_offset_df.withColumn(output_col, expr("_place + _shift")).drop(
        "_place", "_shift"
    )
