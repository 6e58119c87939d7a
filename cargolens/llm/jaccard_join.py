"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and tries.

1. Sort every set by a global shingle order, rarest first (`shingle_order`).
2. Deduplicate identical sets, keeping the one with the minimum id as their representative.
3. Group sets by each anchor in their prefix. Two similar sets must share a shingle within their
   prefixes (Chaudhuri et al. 2006), so every similar pair appears in at least one group.
4. Index each group's sets in a trie and probe it with the same sets (`set_trie`). Oversized groups
   are hash-partitioned into blocks and processed as tiles: one indexed block and one probe block.

The only approximation is that shingles are compared by 64-bit hash. No caps are applied.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    size,
    struct,
    when,
)

from cargolens.errors import ConfigurationError
from cargolens.llm.batches import sanitize_text
from cargolens.llm.columns import column, pack_row, unpack_row
from cargolens.llm.components import connected_components, local_connected_components
from cargolens.llm.set_trie import WeightedSets, SetTrie
from cargolens.llm.shingle_order import build_ordered_sets
from cargolens.llm.shingles import SHINGLE_WORDS
from cargolens.operators.lookups import Lookup, join_lookups
from cargolens.operators.ordering import first_per_key, top_n_per_key
from cargolens.sources.scratch import materialize

# Target block size in runs. Each set counts as its own runs plus `_RUNS_PER_SET` of overhead.
RUNS_PER_BLOCK = 2**17
_RUNS_PER_SET = 256
NUM_PIVOTS = 8
_COPIES_PER_STEP = 1024


class JaccardJoin:
    """Self-join that matches documents with a shingle Jaccard similarity of at least `percent`.

    Text that is null or has no words gives an empty set and matches nothing. Text is never
    truncated. Ids are integers. Rows are deduplicated by id, keeping the first text in sort order,
    and rows with a null id are excluded from matching. Other columns are ignored, and empty input
    gives empty output. The constructor eagerly reads the texts and materializes their shingle sets.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int = 80,
        shingle_words: int = SHINGLE_WORDS,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_runs: int = RUNS_PER_BLOCK,
    ):
        if not 0 < percent <= 100:
            raise ConfigurationError(
                "the similarity must be above 0 and at most 100 percent"
            )
        self._percent = percent
        self._block_runs = block_runs
        rows = pack_row(
            docs,
            id=column(id_column).cast("long"),
            text=sanitize_text(column(text_column)),
        )
        self._unnamed = rows.filter("id IS NULL")
        self._named = rows.filter("id IS NOT NULL")
        duplicate_count, text_bytes = self._named.selectExpr(
            "count(id) - count(DISTINCT id)", "coalesce(sum(octet_length(text)), 0)"
        ).first()
        if duplicate_count:
            self._named = first_per_key(self._named, ["id"], ["text"])
        sets = build_ordered_sets(
            self._named.select("id", "text"), text_bytes, shingle_words
        )
        self._sets = self._with_representatives(sets)

    def membership(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `representative`."""
        return self._sets.selectExpr(
            "id AS doc_id", "size AS n_shingles", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return all similar representative pairs (`left_id` < `right_id`) with their `jaccard`."""
        members = self._group_members().withColumn("probe_blocks", col("blocks"))
        emit_pairs = partial(_emit_similar_pairs, percent=self._percent)
        schema = "left_id long, right_id long, jaccard double"
        return (
            _build_cross_tiles(members, members)
            .mapInArrow(emit_pairs, schema)
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and its component's minimum id, `component_id`.

        This avoids enumerating all similar pairs. Each block is first joined only with itself and
        a few pivots from its group, which connects large near-duplicate clusters in linear time.
        Only the sets still outside their group's largest component are probed against all blocks.
        """
        members = self._group_members()
        star_edges = connected_components(self._connect(_build_diagonal_tiles(members)))
        multi_block_members = members.filter("blocks > 1")
        if not multi_block_members.isEmpty():
            labelled = materialize(_relabel(multi_block_members, "label", star_edges))
            star_edges = connected_components(
                star_edges.union(self._connect(self._stray_tiles(labelled)))
            )
        labelled = _relabel(self._sets.drop("runs"), "representative", star_edges)
        return labelled.selectExpr(
            "id doc_id", "size n_shingles", "representative component_id"
        )

    def survivors(self) -> DataFrame:
        """Return the minimum-id input row of each component and all null-id rows, unchanged."""
        duplicate_ids = (
            self.components()
            .filter("doc_id != component_id")
            .selectExpr("doc_id AS id")
        )
        return unpack_row(
            self._named.join(materialize(duplicate_ids), "id", "anti").unionByName(
                self._unnamed
            )
        )

    def _with_representatives(self, sets: DataFrame) -> DataFrame:
        """Assign each set its representative and materialize the result.

        Only representatives with enough shared shingles to reach the threshold keep their `runs`.
        """
        shared_count = expr(_weight("runs"))
        content_key = expr(
            "struct(get(runs, 0).anchor AS anchor, xxhash64(runs) AS hash)"
        )
        sets = materialize(
            sets.select(
                "id",
                "size",
                when(
                    100 * shared_count >= self._percent * col("size"), col("runs")
                ).alias("runs"),
                when(
                    (shared_count == col("size")) & (shared_count > 0), content_key
                ).alias("content"),
            )
        )
        min_ids = (
            sets.filter("content IS NOT NULL")
            .groupBy("content")
            .agg(F.min("id").alias("least"))
        )
        joined = join_lookups(
            sets, Lookup(materialize(min_ids), ["content"]), identity="id"
        )
        representative = "coalesce(least, id) AS representative"
        runs = "if(least < id, NULL, runs)"
        return materialize(
            joined.selectExpr("id", "size", representative, f"{runs} AS runs")
        )

    def _group_members(self) -> DataFrame:
        """Return one row per set and anchor group, with the group's number of `blocks`."""
        prefix_length = f"""aggregate(runs.weight, struct({_weight("runs")} AS rest, 0 AS length),
            (at, weight) -> struct(
                at.rest - weight AS rest,
                at.length + int(100 * at.rest >= {self._percent} * size) AS length),
            at -> at.length)"""
        anchors = (
            f"explode(array_distinct(slice(runs.anchor, 1, {prefix_length}))) AS anchor"
        )
        suffix_runs = (
            "slice(runs, int(array_position(runs.anchor, anchor)), size(runs))"
        )
        members = self._sets.selectExpr("id", "size", "runs", anchors).selectExpr(
            "anchor",
            "id",
            "id AS label",
            "size",
            f"{_weight(suffix_runs)} AS rest",
            "runs.rank AS ranks",
            "runs.weight AS weights",
        )
        groups = members.groupBy("anchor").agg(
            self._blocks(), F.min("size").alias("least_size")
        )
        large_groups = Lookup(materialize(groups.filter("blocks > 1")), ["anchor"])
        can_match = (
            f"{100 + self._percent} * rest >= {self._percent} * (size + least_size)"
        )
        candidates = join_lookups(members, large_groups, identity="id").filter(
            f"blocks IS NULL OR {can_match}"
        )
        return candidates.fillna({"blocks": 1})

    def _blocks(self) -> Column:
        total_cost = F.sum(size("weights") + _RUNS_PER_SET)
        return ceil(total_cost / self._block_runs).cast("int").alias("blocks")

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that probe each group with the sets outside its largest component."""
        counts = members.groupBy("anchor", col("label").alias("largest")).count()
        largest = first_per_key(counts, ["anchor"], [desc("count"), "largest"]).drop(
            "count"
        )
        probes = join_lookups(
            members, Lookup(materialize(largest), ["anchor"]), identity="id"
        )
        probes = probes.filter("label != largest").drop("largest")
        block_counts = probes.groupBy("anchor").agg(
            self._blocks().alias("probe_blocks")
        )
        block_counts = Lookup(materialize(block_counts), ["anchor"])
        return _build_cross_tiles(
            *(
                join_lookups(side, block_counts, identity="id")
                for side in (members, probes)
            )
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        return tiles.mapInArrow(
            partial(_emit_star_edges, percent=self._percent), "high long, low long"
        )


def _weight(runs: str) -> str:
    return f"aggregate({runs}.weight, 0L, (total, weight) -> total + weight)"


def _relabel(rows: DataFrame, name: str, star_edges: DataFrame) -> DataFrame:
    """Replace each id in column `name` with the minimum id of its component."""
    joined = join_lookups(
        rows, Lookup(star_edges.toDF(name, "root"), [name]), identity="id"
    )
    return joined.withColumn(name, coalesce("root", name)).drop("root")


def _assign_block(rows: DataFrame, name: str, count: str) -> DataFrame:
    return rows.withColumn(name, expr(f"int(pmod(xxhash64(anchor, id), {count}))"))


def _replicate_to_blocks(rows: DataFrame, name: str, count: str) -> DataFrame:
    """Replicate rows to every block in two stages, to spread a large fan-out across tasks."""
    range_starts = expr(f"explode(sequence(0, {count} - 1, {_COPIES_PER_STEP}))")
    repartitioned = rows.withColumn(name, range_starts).repartition(
        "anchor", "id", name
    )
    range_end = f"least({name} + {_COPIES_PER_STEP}, {count}) - 1"
    return repartitioned.withColumn(
        name, expr(f"explode(sequence({name}, {range_end}))")
    )


def _collect_sets(name: str, condition: str = "true") -> Column:
    set_struct = struct("label", "size", "ranks", "weights")
    return collect_list(when(expr(condition), set_struct)).alias(name)


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build a self-join tile per block, adding the group's most typical sets to each as pivots."""
    pivot_order = [expr("rest / size").desc(), col("ranks")[0].desc(), "id"]
    pivots = top_n_per_key(
        members.filter("blocks > 1"), ["anchor"], pivot_order, NUM_PIVOTS, "place"
    )
    replicated_pivots = _replicate_to_blocks(pivots.drop("place"), "block", "blocks")
    block_members = _assign_block(members, "block", "blocks").unionByName(
        replicated_pivots
    )
    blocks = block_members.groupBy("anchor", "block").agg(_collect_sets("stored"))
    return blocks.filter("size(stored) > 1").selectExpr("stored", "stored AS probes")


def _build_cross_tiles(indexed: DataFrame, probes: DataFrame) -> DataFrame:
    """Build a tile for every (indexed block, probe block) pair within each group."""
    row_axis = ("block", "blocks")
    column_axis = ("probe_block", "probe_blocks")
    indexed = _assign_block(indexed.withColumn("is_probe", lit(False)), *row_axis)
    probes = _assign_block(probes.withColumn("is_probe", lit(True)), *column_axis)
    replicated = _replicate_to_blocks(indexed, *column_axis).unionByName(
        _replicate_to_blocks(probes, *row_axis)
    )
    tiles = replicated.groupBy("anchor", "block", "probe_block").agg(
        _collect_sets("stored", "NOT is_probe"), _collect_sets("probes", "is_probe")
    )
    return tiles.filter("size(stored) > 0 AND size(probes) > 0").select(
        "stored", "probes"
    )


def _find_similar_pairs(
    tiles: Iterator[pa.RecordBatch], percent: int
) -> Iterator[list[np.ndarray]]:
    """Yield each tile's matches as arrays of indexed labels, probe labels and similarities."""
    for indexed_rows, probe_rows in (
        tile for batch in tiles for tile in zip(*batch.columns)
    ):
        (labels, indexed), (probe_labels, probes) = _read_sets(
            indexed_rows
        ), _read_sets(probe_rows)
        pairs = [
            (
                np.full(len(probe_indices), labels[set_index]),
                probe_labels[probe_indices],
                overlaps
                / (indexed.sizes[set_index] + probes.sizes[probe_indices] - overlaps),
            )
            for set_index, probe_indices, overlaps in SetTrie(indexed).search(
                probes, percent
            )
        ]
        if pairs:
            yield [np.concatenate(parts) for parts in zip(*pairs)]


def _read_sets(rows: pa.ListScalar) -> tuple[np.ndarray, WeightedSets]:
    labels, sizes, ranks, weights = rows.values.flatten()
    offsets = ranks.offsets.to_numpy()
    flat_arrays = ranks.flatten().to_numpy(), weights.flatten().to_numpy()
    return labels.to_numpy(), WeightedSets(
        sizes.to_numpy(), offsets - offsets[0], *flat_arrays
    )


def _emit_similar_pairs(
    tiles: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for pairs in _find_similar_pairs(tiles, percent):
        yield pa.record_batch(pairs, ["left_id", "right_id", "jaccard"]).filter(
            pairs[0] < pairs[1]
        )


def _emit_star_edges(
    tiles: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for left, right, _ in _find_similar_pairs(tiles, percent):
        yield pa.record_batch(
            list(local_connected_components(left, right)), ["high", "low"]
        )
