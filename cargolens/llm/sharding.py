"""Partition a table into shards of roughly equal byte size using a k-d tree over its metadata.

Each node is split at the weighted median of its widest dimension, so similar rows share a shard.
All nodes in a level are split together using only DataFrame operations. The coordinates are
range-partitioned, per-partition sums identify the partition containing each node's median, and a
running sum over just that partition locates it. Only one row of totals is collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from cargolens.errors import ConfigurationError
from cargolens.llm.columns import column, pack_row, unpack_row
from cargolens.operators.lookups import Lookup, join_lookups, materialize_unless_small
from cargolens.operators.ordering import add_row_numbers
from cargolens.sources.scratch import materialize

SPLITTABLE_FRACTION = 0.04

_SORT_KEY = "struct(coalesce(point[axis], double('-inf')) AS coordinate, place, piece)"


@dataclass(frozen=True)
class KdTree:
    """A fitted k-d tree with leaves 0 to `shards` - 1. Nodes are identified by their first leaf."""

    shards: int
    dimensions: Sequence[Column | str]
    id_column: str
    divisible: DataFrame
    levels: Sequence[DataFrame]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add or replace `shard`, preserving other columns. Accepts rows not seen during fitting."""
        points = _with_tiebreaker(
            _to_points(rows, self.dimensions, self.id_column), self.divisible
        )
        for splits in self.levels:
            points = _assign_child_nodes(points, splits)
        return unpack_row(points, "shard")


def fit_kd_tree(
    rows: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    id_column: str = "doc_id",
) -> KdTree:
    """Fit a k-d tree with leaves of about `target_bytes` each, or `shards` leaves of similar size.

    Dimensions are numeric, and their widths are normalized by their range over the whole table.
    Null and non-finite values sort first. Each row counts as at least one byte, even if its size is
    null. A node with an odd number of leaves is split at the corresponding quantile instead of the
    median.

    Rows with equal coordinates share a shard unless their total size exceeds `SPLITTABLE_FRACTION`
    of a shard, in which case they may be split by id. Duplicate rows always share a shard. Rows
    larger than a shard can leave some shards empty. A tree fitted on an empty table assigns every
    row to shard 0.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ConfigurationError(
            "give either target_bytes or shards, as a positive number"
        )
    weight = greatest(size.cast("long"), lit(1))
    points = materialize(
        _to_points(rows, dimensions, id_column, weight=weight).drop("_row")
    )
    total_bytes, scales = points.agg(
        F.sum("weight"), _normalized_widths([1.0] * len(dimensions))
    ).first()
    shards = shards or max(1, math.ceil((total_bytes or 0) / target_bytes))

    weights = points.groupBy("place").agg(F.sum("weight").alias("weight"))
    skewed_keys = weights.filter(
        col("weight") > SPLITTABLE_FRACTION * (total_bytes or 0) / shards
    )
    splittable = materialize(
        skewed_keys.select("place", lit(True).alias("is_divisible"))
    )

    points = _with_tiebreaker(points, splittable).withColumn("leaves", lit(shards))
    levels = []
    for _ in range(math.ceil(math.log2(shards))):
        partitioned = _partition_by_widest_axis(points.filter("leaves > 1"), scales)
        levels.append(materialize(_compute_median_splits(partitioned)))
        points = _assign_child_nodes(partitioned.drop("axis", "range"), levels[-1])
    return KdTree(shards, dimensions, id_column, splittable, levels)


def assign_slots(sharded: DataFrame, order_column: str = "doc_id") -> DataFrame:
    """Add or replace `slot`, the zero-based row number per `shard`, using a distributed sort."""
    packed = pack_row(sharded, shard=col("shard"), order=column(order_column))
    numbered = add_row_numbers(packed, ["shard", "order"], "number")
    offsets = materialize_unless_small(
        numbered.groupBy("shard").agg(F.min("number").alias("start"))
    )
    joined = join_lookups(numbered, Lookup(offsets, ["shard"]), identity="number")
    return unpack_row(
        joined.withColumn("slot", expr("number - start").cast("long")), "slot"
    )


def _to_points(
    rows: DataFrame,
    dimensions: Sequence[Column | str],
    id_column: str,
    **extra_columns: Column,
) -> DataFrame:
    values = [
        (column(d) if isinstance(d, str) else d).try_cast("double") for d in dimensions
    ]
    coordinates = [when(F.abs(value) < math.inf, value) for value in values]
    id_hash = xxhash64(column(id_column))
    return pack_row(
        rows,
        point=array(*coordinates),
        place=xxhash64(*coordinates),
        identity=id_hash,
        # A literal 0 would be constant-folded, leaving the root lookup without a join key.
        shard=(id_hash % 1).cast("int"),
        **extra_columns,
    )


def _with_tiebreaker(points: DataFrame, splittable: DataFrame) -> DataFrame:
    """Add the `piece` tiebreaker, which differs between equal points only if they are splittable."""
    flagged = join_lookups(points, Lookup(splittable, ["place"]), identity="identity")
    return flagged.withColumn("piece", expr("if(is_divisible, identity, 0)")).drop(
        "is_divisible"
    )


def _normalized_widths(scales: Sequence[float]) -> Column:
    half_coords = [col("point")[axis] / 2 for axis in range(len(scales))]
    widths = [
        try_divide(F.max(x) - F.min(x), lit(scale))
        for x, scale in zip(half_coords, scales)
    ]
    return array(*[coalesce(width, lit(0.0)) for width in widths])


def _partition_by_widest_axis(points: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Range-partition points along their node's widest `axis` and materialize the result.

    The partition id is stored in `range`.
    """
    widths = points.groupBy("shard").agg(_normalized_widths(scales).alias("widths"))
    axes = widths.selectExpr(
        "shard", "int(array_position(widths, array_max(widths))) - 1 AS axis"
    )
    with_axis = join_lookups(
        points, Lookup(materialize_unless_small(axes), ["shard"]), identity="identity"
    )
    partitioned = with_axis.repartitionByRange("shard", expr(_SORT_KEY))
    return materialize(partitioned.withColumn("range", spark_partition_id()))


def _compute_median_splits(partitioned: DataFrame) -> DataFrame:
    """Return each node's split `axis`, weighted median `pivot`, and the side the pivot goes to."""
    range_weights = partitioned.groupBy("shard", "leaves", "range").agg(
        F.sum("weight").alias("weight")
    )
    left_weight = expr(
        "sum(weight) OVER (PARTITION BY shard) / leaves * (leaves div 2)"
    )
    median_ranges = _find_weight_crossing(
        range_weights.withColumn("wanted", left_weight), "range"
    )
    median_ranges = Lookup(
        materialize_unless_small(median_ranges.select("shard", "range", "wanted")),
        ["shard", "range"],
    )
    candidates = join_lookups(partitioned, median_ranges, identity="identity").filter(
        "wanted IS NOT NULL"
    )
    by_pivot = candidates.groupBy(
        "shard", "leaves", "axis", "wanted", expr(_SORT_KEY).alias("pivot")
    )
    return _find_weight_crossing(
        by_pivot.agg(F.sum("weight").alias("weight")), "pivot"
    ).selectExpr(
        "shard",
        "axis",
        "pivot",
        "wanted < weight / 2 AS pivot_goes_right",
        "int(leaves div 2) AS left_leaves",
        "leaves - int(leaves div 2) AS right_leaves",
    )


def _find_weight_crossing(weights: DataFrame, order_column: str) -> DataFrame:
    """Return the row at which each node's cumulative weight reaches `wanted`.

    In the result, `wanted` is the weight still needed from that row.
    """
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("shard").orderBy(order_column)
    ) - col("weight")
    remaining = weights.withColumn("wanted", col("wanted") - preceding_weight)
    return remaining.filter("wanted > 0 AND wanted <= weight")


def _assign_child_nodes(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each point to the left or right child of its current node."""
    goes_right = f"{_SORT_KEY} > pivot OR {_SORT_KEY} = pivot AND pivot_goes_right"
    assigned = join_lookups(
        points, Lookup(splits, ["shard"]), identity="identity"
    ).withColumns(
        {
            "shard": expr(f"if({goes_right}, shard + left_leaves, shard)"),
            "leaves": expr(f"if({goes_right}, right_leaves, left_leaves)"),
        }
    )
    return assigned.select(*points.columns)
