"""Exact quantiles without sorting the values or collecting them on a single node.

Spark's `percentile` keeps every distinct value in a single buffer. This module counts values in
ordered bins instead, and subdivides only the bins that contain a target rank. Each pass is a
map-side aggregation whose size does not depend on the row count. Monetary amounts typically take
two passes, and arbitrary doubles at most five.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.sql_text import sql_literal

BINS_PER_DOUBLING = 64
BINS_PER_REFINEMENT = 2**14
_MIN_EXPONENT = -1075


class _Bin(NamedTuple):
    """A bin of `size` column values in [`low`, `high`], beginning at zero-based rank `start`."""

    column: str
    start: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bin, or None if the bounds do not determine it."""
        if rank == self.start or self.low == self.high:
            return self.low
        return self.high if rank == self.start + self.size - 1 else None


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles for each column by linear interpolation at rank p(n-1).

    Null, NaN and infinite values are ignored, and a column with no values yields None. `df` is
    scanned once per pass, so it should be materialized or cached.
    """
    values_df = df.unpivot([], list(columns), "name", "value")
    bins = _build_log_bins(values_df, columns)
    counts = {
        column: sum(b.size for b in bins if b.column == column) for column in columns
    }
    target_ranks = {
        (column, round_fn(p * (count - 1)))
        for column, count in counts.items()
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
        if count
    }
    order_stats = _find_order_statistics(values_df, bins, target_ranks)

    def interpolate(column: str, p: float) -> float | None:
        if not counts[column]:
            return None
        rank = p * (counts[column] - 1)
        lower = order_stats[column, math.floor(rank)]
        upper = order_stats[column, math.ceil(rank)]
        return lower + (upper - lower) * (rank - math.floor(rank))

    return {
        column: [interpolate(column, p) for p in probabilities] for column in columns
    }


def _find_order_statistics(
    values_df: DataFrame, bins: list[_Bin], target_ranks: set[tuple[str, int]]
) -> dict[tuple[str, int], float]:
    """Find the value at each target (column, rank), refining bins until all are resolved."""
    order_stats, bins_to_refine = {}, set()
    for column, rank in target_ranks:
        target_bin = next(
            b for b in bins if b.column == column and 0 <= rank - b.start < b.size
        )
        value = target_bin.value_at(rank)
        if value is None:
            bins_to_refine.add(target_bin)
        else:
            order_stats[column, rank] = value
    if bins_to_refine:
        order_stats |= _find_order_statistics(
            values_df,
            _refine_bins(values_df, sorted(bins_to_refine)),
            target_ranks - set(order_stats),
        )
    return order_stats


def _build_log_bins(values_df: DataFrame, columns: Sequence[str]) -> list[_Bin]:
    """Build logarithmic bins, which require no prior knowledge of the value range."""
    magnitude = f"floor((log2(abs(value)) - ({_MIN_EXPONENT})) * {BINS_PER_DOUBLING})"
    bin_expr = f"if(value = 0, 0, int(sign(value)) * {magnitude})"
    root_bins = [
        _Bin(column, 0, 0, -sys.float_info.max, sys.float_info.max)
        for column in columns
    ]
    return _split_bins(values_df, dict.fromkeys(root_bins, bin_expr))


def _refine_bins(values_df: DataFrame, parents: Sequence[_Bin]) -> list[_Bin]:
    """Split each parent bin into equal-width bins."""

    def build_bin_expr(parent: _Bin) -> str:
        fraction = f"(value - {sql_literal(parent.low)}) / {sql_literal(parent.high - parent.low)}"
        return f"floor({fraction} * {BINS_PER_REFINEMENT})"

    return _split_bins(
        values_df, {parent: build_bin_expr(parent) for parent in parents}
    )


def _split_bins(values_df: DataFrame, bin_exprs: Mapping[_Bin, str]) -> list[_Bin]:
    """Split bins in one pass. Each bin's SQL expression must be non-decreasing in `value`."""
    cases = " ".join(
        f"WHEN name = {sql_literal(parent.column)} "
        f"AND value >= {sql_literal(parent.low)} AND value <= {sql_literal(parent.high)} "
        f"THEN named_struct('parent', {index}, 'step', {bin_expr})"
        for index, (parent, bin_expr) in enumerate(bin_exprs.items())
    )
    bin_stats_df = (
        values_df.selectExpr("value", f"CASE {cases} END AS place")
        .filter("place IS NOT NULL")
        .groupBy("place.parent", "place.step")
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    parents = list(bin_exprs)
    bins, offsets = [], defaultdict(int)
    for index, _, size, low, high in sorted(bin_stats_df.collect()):
        parent = parents[index]
        bins.append(_Bin(parent.column, parent.start + offsets[index], size, low, high))
        offsets[index] += size
    return bins
