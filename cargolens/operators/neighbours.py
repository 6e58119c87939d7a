"""Distributed k-nearest-neighbour search without an all-pairs comparison.

1. Keep the first k + 1 rows for each distinct vector. Later duplicates cannot be a neighbour of
   any row, and reuse the result of the last retained duplicate.
2. Partition the space into cells of bounded size using a k-d tree built from a sample. Outliers
   get their own cells.
3. Within each cell, compute a radius for each point that is guaranteed to contain k neighbours,
   and replicate the point to every cell within that radius.
4. Search each cell for the queries routed to it, and keep the k nearest candidates per row.

The sample is only used to balance the cells and does not affect exact results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    xxhash64,
)

from cargolens.functions.cell_search import (
    CellIndex,
    CellSearchConfig,
    search_cells,
    to_points_and_ids,
)
from cargolens.functions.draws import DEFAULT_SEED, random_choice, random_uniform
from cargolens.functions.kdtree import KdTree, build_split_table, compute_mean_splits
from cargolens.operators.lookups import Lookup, join_lookups, materialize_unless_small
from cargolens.operators.ordering import top_n_per_key
from cargolens.sources.scratch import materialize

CELL_POINTS = 32_768
MIN_CELLS = 16
MIN_CELL_POINTS = 256
# Caps the broadcast tree near 2**20 splits of 28 bytes. Beyond that, leaves are hashed into cells.
MAX_DEPTH = 20
LEVELS_PER_PASS = 8
SAMPLE_PER_CELL = 64
# Splits are uneven, so a cell may exceed its target size by this factor.
CELL_TOLERANCE = 1.5

_CELL_ROW_SCHEMA = "row_id bigint, vector array<double>, asking boolean, cell bigint"
_VECTOR_DEDUP_KEYS = ("fingerprint", "vector")


def find_nearest_neighbours(
    points_df: DataFrame,
    k: int = 5,
    slack: float = 0.0,
    cell_points: int = CELL_POINTS,
    codes: int = 0,
    asking: Column | bool = True,
) -> DataFrame:
    """Find the k nearest neighbours of each (`row_id`, `vector`) row, excluding the row itself.

    Neighbours are ranked by Euclidean distance, then row ID. If `slack` is positive, the search is
    approximate and scans fewer cells: the neighbour at each rank is at most 1 + slack times as far
    away as the true one.

    The last `codes` vector components each encode a one-hot group: 0 if no indicator is set,
    otherwise a value in (0, 1] identifying the indicator. `asking` selects the query rows. Other
    rows can still be neighbours, but are not guaranteed results of their own.
    """
    fingerprint = xxhash64("vector").alias("fingerprint")
    keyed_df = points_df.select(
        "row_id", "vector", lit(asking).alias("asking"), fingerprint
    )
    search_df = materialize(
        top_n_per_key(keyed_df, _VECTOR_DEDUP_KEYS, ["row_id"], k + 1, "copy")
    )
    size, representative_count = search_df.agg(
        count("*"), count_if(col("copy") > k)
    ).first()

    vectors_df = search_df.selectExpr(
        "row_id", "vector", f"asking OR copy > {k} AS asking"
    )
    depth = _choose_tree_depth(size, cell_points)
    cells = _build_kd_tree(vectors_df, size, depth)
    per_leaf = math.ceil(size / cell_points / 2**depth)
    search = CellSearchConfig(k, slack, codes)
    routed_df = _plan_visits(
        _place(vectors_df, cells, per_leaf), cells, per_leaf, search
    )
    candidates_df = _answer_visits(routed_df, search)
    neighbours_df = top_n_per_key(
        candidates_df, ["row_id"], ["distance", "neighbour_row_id"], k, "neighbour_rank"
    ).select("row_id", "neighbour_rank", "neighbour_row_id", "distance")
    if not representative_count:
        return neighbours_df
    neighbours_df = materialize(neighbours_df)
    return neighbours_df.unionByName(
        _propagate_neighbours_to_duplicates(
            keyed_df, search_df.filter(col("copy") > k), neighbours_df
        )
    )


def _choose_tree_depth(size: int, cell_points: int) -> int:
    num_cells = max(1, size / cell_points, min(MIN_CELLS, size / MIN_CELL_POINTS))
    return min(MAX_DEPTH, math.ceil(math.log2(num_cells)))


def _build_kd_tree(vectors_df: DataFrame, size: int, depth: int) -> Broadcast:
    """Build the k-d tree a few levels per pass, splitting each cell using a sample of its points.

    Each sample has about SAMPLE_PER_CELL * 2**LEVELS_PER_PASS points, regardless of the row count.
    """
    sc = vectors_df.sparkSession.sparkContext
    random_value = random_uniform(col("row_id"), DEFAULT_SEED, "cells")
    splits = []
    cells = sc.broadcast(build_split_table([]))
    for start_depth in range(0, depth, LEVELS_PER_PASS):
        end_depth = min(depth, start_depth + LEVELS_PER_PASS)
        sample_df = vectors_df.filter(
            random_value < SAMPLE_PER_CELL * 2**end_depth / size
        )
        leaf_size = CELL_TOLERANCE * min(SAMPLE_PER_CELL, size / 2**end_depth)
        if start_depth:
            splits += _split_cells(sample_df, cells, leaf_size).collect()
        else:
            splits += compute_mean_splits(
                *to_points_and_ids(sample_df.toArrow().sort_by("row_id")), leaf_size
            )
        cells = sc.broadcast(build_split_table(splits))
    return cells


def _split_cells(sample_df: DataFrame, cells: Broadcast, leaf_size: float) -> DataFrame:
    schema = pa.schema(
        {"node": "int64", "axis": "int32", "value": "float64", "id": "int64"}
    )

    def split_cell(table: pa.Table) -> pa.Table:
        node = KdTree(cells.value).node_of(table["cell"][0].as_py())
        splits = compute_mean_splits(
            *to_points_and_ids(table.sort_by("row_id")), leaf_size, node
        )
        return pa.Table.from_pylist(
            [dict(zip(schema.names, split)) for split in splits], schema
        )

    by_cell = _place(sample_df, cells).groupBy("cell")
    return by_cell.applyInArrow(
        split_cell, "node long, axis int, value double, id long"
    )


def _place(vectors_df: DataFrame, cells: Broadcast, per_leaf: int = 1) -> DataFrame:
    """Add a `cell` column with each row's assigned cell."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = KdTree(cells.value)
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(tree.leaf_of(*to_points_and_ids(batch)))
            )

    salt = random_choice(col("row_id"), DEFAULT_SEED, "leaf", max(1, per_leaf))
    assigned_df = vectors_df.mapInArrow(assign_leaves, _CELL_ROW_SCHEMA)
    return assigned_df.withColumn("cell", col("cell") * per_leaf + salt)


def _plan_visits(
    placed: DataFrame, cells: Broadcast, per_leaf: int, search: CellSearchConfig
) -> DataFrame:
    """Route each point to its own cell and each query to all cells that may hold its neighbours."""

    def route_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CellIndex(pa.Table.from_batches(list(batches)), search)
        is_query = np.asarray(index.rows["asking"])
        source_cell = index.rows["cell"][0].as_py()
        radius = np.where(is_query, index.radii(), 0)
        vectors = index.rows["vector"].combine_chunks()
        for leaf, nearby in KdTree(cells.value).leaves_near(
            index.points, radius / (1 + search.slack)
        ):
            for cell in range(leaf * per_leaf, (leaf + 1) * per_leaf):
                if len(
                    row_indices := (
                        nearby if cell == source_cell else nearby[is_query[nearby]]
                    )
                ):
                    columns = {
                        "row_id": index.ids[row_indices],
                        "vector": vectors.take(row_indices),
                        "asking": is_query[row_indices],
                        "cell": np.full(len(row_indices), cell),
                        "radius": radius[row_indices],
                        "resident": np.full(len(row_indices), cell == source_cell),
                    }
                    yield pa.record_batch(columns)

    schema = f"{_CELL_ROW_SCHEMA}, radius double, resident boolean"
    return placed.groupBy("cell").applyInArrow(route_points, schema)


def _answer_visits(visits: DataFrame, search: CellSearchConfig) -> DataFrame:
    """Search each cell, holding only its own points in memory and streaming the queries."""
    sorted_df = visits.repartition("cell").sortWithinPartitions(
        "cell", desc("resident")
    )
    output_schema = "row_id bigint, neighbour_row_id bigint, distance double"
    return sorted_df.mapInArrow(
        lambda batches: search_cells(batches, search), output_schema
    )


def _propagate_neighbours_to_duplicates(
    points_df: DataFrame, representatives_df: DataFrame, neighbours_df: DataFrame
) -> DataFrame:
    """Give each skipped duplicate the neighbours of the last searched row with the same vector."""
    neighbour = struct("neighbour_rank", "neighbour_row_id", "distance")
    lookup_df = (
        representatives_df.join(neighbours_df, "row_id")
        .groupBy(*_VECTOR_DEDUP_KEYS)
        .agg(
            F.max("row_id").alias("last_searched"),
            collect_list(neighbour).alias("neighbours"),
        )
    )
    return (
        join_lookups(
            points_df, Lookup(materialize_unless_small(lookup_df), _VECTOR_DEDUP_KEYS)
        )
        .filter(col("row_id") > col("last_searched"))
        .select("row_id", inline("neighbours"))
    )
