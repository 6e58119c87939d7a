"""Exact top-k search by inner product.

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size, so
neither side is broadcast or fully loaded into memory. Each task multiplies one block by one shard
in tiles and keeps the top k per query. The partial results are then merged by tree reduction.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from cargolens.llm.columns import column
from cargolens.sources.scratch import materialize

BLOCK_COMPONENTS = 2**19
TILE_SCORES = 2**20
MERGE_FAN_IN = 64

_LONG_MAX = 2**63 - 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Convert each component x to the integer floor(scale * x), or null if x is not finite."""

    def quantize_component(component: Column) -> Column:
        return when(
            F.abs(component) < math.inf, floor(component.cast("double") * scale)
        )

    return transform(vector, quantize_component)


def search_top_k(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own: bool = True,
    block_components: int = BLOCK_COMPONENTS,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return up to k highest-scoring matches per query: `query_id`, `rank`, `vec_id` and `score`.

    Ties go to the smaller id. `skip_own` excludes candidates with the same id as the query.
    Integer vectors get exact integer scores, clamped to the long range; other vectors get double
    scores. Shorter vectors, including empty ones, are zero-padded. Rows are dropped if their id
    or vector is null, or a component is null or not finite. Neither queries nor candidates are
    deduplicated. Other columns are ignored, and the result is empty if either input is empty.
    """
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries_df, corpus_df)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    candidates_df = _materialize_valid_vectors(
        corpus_df, id_column, vector_column, numeric_type
    )
    valid_queries_df = _materialize_valid_vectors(
        queries_df, id_column, vector_column, numeric_type
    ).withColumnRenamed("row", "query")
    num_shards = _count_blocks(candidates_df, block_components)
    num_blocks = _count_blocks(valid_queries_df, block_components)

    blocks_df = _assign_and_replicate_blocks(
        valid_queries_df, "block", xxhash64("query"), num_blocks, "shard", num_shards
    )
    shards_df = _assign_and_replicate_blocks(
        candidates_df, "shard", xxhash64("row"), num_shards, "block", num_blocks
    ).drop("row")
    search = partial(_search_shard, k=k, skip_own=skip_own)
    top_k_df = (
        blocks_df.groupBy("block", "shard")
        .cogroup(shards_df.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: search(block, shard),
            f"query long, query_id long, shard int, best array<struct<cost: {numeric_type}, id: long>>",
        )
    )
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        parent_shard = expr(f"shard div {fan_in}").alias("shard")
        top_k_df = top_k_df.groupBy("query", "query_id", parent_shard).agg(merged_top_k)
        num_shards = math.ceil(num_shards / fan_in)
    ranked_df = top_k_df.select("query_id", posexplode("best").alias("place", "hit"))
    return ranked_df.selectExpr(
        "query_id", "place + 1 rank", "hit.id vec_id", "-hit.cost score"
    )


def _materialize_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, number: str
) -> DataFrame:
    """Materialize the valid vectors, adding a unique `row` id to distinguish duplicates."""
    vectors_df = rows.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).cast(f"array<{number}>").alias("vector"),
    )
    valid_df = vectors_df.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    return materialize(valid_df.withColumn("row", monotonically_increasing_id()))


def _count_blocks(rows: DataFrame, block_components: int) -> int:
    row_count, max_dim = rows.agg(count("*"), F.max(size("vector"))).first()
    return max(1, math.ceil(row_count * (max_dim or 1) / block_components))


def _assign_and_replicate_blocks(
    rows: DataFrame,
    bucket_column: str,
    key: Column,
    num_buckets: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row to a bucket by key and replicate it for every bucket of the other input."""
    bucketed_df = rows.withColumn(
        bucket_column, pmod(key, lit(num_buckets)).cast("int")
    )
    return bucketed_df.withColumn(
        replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return the shard's top k per query. Costs are negated scores, so results sort ascending."""
    shard = shard.sort_by("id")
    query_matrix = _to_matrix(block["vector"])
    corpus_matrix = _to_matrix(shard["vector"])
    score_dtype = query_matrix.dtype
    dim = min(query_matrix.shape[1], corpus_matrix.shape[1])
    exact_dtype = _select_exact_dtype(query_matrix, corpus_matrix)
    query_matrix = -query_matrix[:, :dim].astype(exact_dtype)
    corpus_matrix = corpus_matrix[:, :dim].astype(exact_dtype).T
    query_ids = block["id"].to_numpy()
    corpus_ids = shard["id"].to_numpy()

    hits = []
    tile_rows = max(1, TILE_SCORES // max(1, len(corpus_ids)))
    for start in range(0, max(1, len(query_ids)), tile_rows):
        costs = query_matrix[start : start + tile_rows] @ corpus_matrix
        if exact_dtype is object:
            costs = np.clip(costs, -_LONG_MAX, _LONG_MAX)
        if skip_own:
            costs[query_ids[start : start + tile_rows, None] == corpus_ids] = np.inf
        rows, cols = _k_smallest_per_row(costs, k)
        hits.append(
            (start + rows, costs[rows, cols].astype(score_dtype), corpus_ids[cols])
        )

    rows, costs, hit_ids = map(np.concatenate, zip(*hits))
    offsets = np.searchsorted(rows, np.arange(len(query_ids) + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays([costs, hit_ids], ["cost", "id"])
    keys = block.select(["query", "id", "shard"]).rename_columns({"id": "query_id"})
    return keys.append_column("best", pa.ListArray.from_arrays(offsets, entries))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Prefer doubles for speed, unless integer sums could reach 2^53 and lose precision."""
    max_magnitudes = [
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)
    ]
    fits_in_double = (
        left.dtype.kind == "f" or math.prod(max_magnitudes) * left.shape[1] < 2**53
    )
    return float if fits_in_double else object


def _k_smallest_per_row(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's k smallest finite costs, sorted by row, cost and column."""
    thresholds = (
        np.partition(costs, k - 1, axis=1)[:, [k - 1]] if costs.shape[1] > k else np.inf
    )
    rows, cols = np.nonzero(costs <= thresholds)
    order = np.lexsort((costs[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    top_k_mask = (np.arange(len(rows)) - np.searchsorted(rows, rows) < k) & (
        costs[rows, cols] < np.inf
    )
    return rows[top_k_mask], cols[top_k_mask]
