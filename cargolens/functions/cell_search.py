"""Task-level k-nearest-neighbour search within a single spatial cell."""

import sys
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from cargolens.functions.kdtree import (
    ROUNDING_TOLERANCE_FACTOR,
    KdTree,
    build_split_table,
    compute_mean_splits,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SIZE = 128
# Prune the buffer to the top k per query once it holds more than this many new candidates.
MAX_BUFFERED_CANDIDATES = 2**18

# Parallel arrays of query ids, neighbour ids and distances.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class CellSearchConfig(NamedTuple):
    """Neighbour count, approximation tolerance and number of categorical vector components."""

    k: int
    slack: float
    codes: int


def to_points_and_ids(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `vector` column as a matrix and the `row_id` column as an array."""
    ids = np.asarray(batch["row_id"])
    return np.asarray(pc.list_flatten(batch["vector"])).reshape(len(ids), -1), ids


class CellIndex:
    """A k-d tree index of one cell's points, with small leaves to limit distance computations."""

    def __init__(self, cell_rows: pa.Table, config: CellSearchConfig):
        self._k, self._slack, self._codes = config
        self.rows = cell_rows.sort_by("row_id")
        self.points, self.ids = to_points_and_ids(self.rows)
        splits = compute_mean_splits(self.points, self.ids, max(LEAF_SIZE, 4 * self._k))
        self._tree = KdTree(build_split_table(splits))
        self._leaves = dict(self._tree.members(self.points, self.ids))

    def radii(self) -> np.ndarray:
        """Return a search radius for each indexed point that guarantees finding k neighbours.

        A leaf of outliers may be very small, so points from adjacent leaves are also considered.
        Finding those is only guaranteed if the radius is scaled up by `1 + slack`.
        """
        leaf_order = np.concatenate(list(self._leaves.values()))
        radius, start = np.empty(len(self.ids)), 0
        for member_indices in self._leaves.values():
            window_start = max(0, start - self._k)
            end = start + len(member_indices)
            window_points = self.points[leaf_order[window_start : end + self._k]]
            distances = _euclidean_distances(
                self.points[member_indices], window_points, self._codes
            )
            leaf_radius = self._enough_within(
                distances[:, start - window_start : end - window_start]
            )
            window_radius = self._enough_within(distances) * (1 + self._slack)
            radius[member_indices], start = np.minimum(leaf_radius, window_radius), end
        return radius

    def nearest(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's k nearest neighbours within its `radius`, excluding self-matches."""
        points, ids = to_points_and_ids(queries)
        candidates = [(ids[:0], ids[:0], np.empty(0))]
        num_buffered = 0
        for pairs in self._candidates(points, ids, np.array(queries["radius"])):
            candidates.append(pairs)
            num_buffered += len(pairs[0])
            if num_buffered > MAX_BUFFERED_CANDIDATES:
                candidates = [self._best(candidates)]
                num_buffered = 0
        return pa.record_batch(
            list(self._best(candidates)), ["row_id", "neighbour_row_id", "distance"]
        )

    def _candidates(
        self, points: np.ndarray, ids: np.ndarray, radius: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield each leaf's pairs within `radius`, shrinking it as closer points are found."""
        for leaf, query_indices in self._tree.leaves_near(
            points, radius / (1 + self._slack)
        ):
            if (member_indices := self._leaves.get(leaf)) is None:
                continue
            leaf_points = self.points[member_indices]
            box_distances = _bounding_box_distances(points[query_indices], leaf_points)
            if len(
                in_range := query_indices[
                    box_distances <= radius[query_indices] * ROUNDING_TOLERANCE_FACTOR
                ]
            ):
                distances = _euclidean_distances(
                    points[in_range], leaf_points, self._codes
                )
                radius[in_range] = np.minimum(
                    radius[in_range], self._enough_within(distances)
                )
                row, column = np.nonzero(distances <= radius[in_range, None])
                yield ids[in_range[row]], self.ids[member_indices[column]], distances[
                    row, column
                ]

    def _best(self, candidates: list[Pairs]) -> Pairs:
        query_ids, neighbour_ids, distances = map(np.concatenate, zip(*candidates))
        order = np.lexsort((neighbour_ids, distances, query_ids))
        order = order[query_ids[order] != neighbour_ids[order]]
        rank = np.arange(len(order)) - np.searchsorted(
            query_ids[order], query_ids[order]
        )
        top_k = order[rank < self._k]
        return query_ids[top_k], neighbour_ids[top_k], distances[top_k]

    def _enough_within(self, distances: np.ndarray) -> np.ndarray | float:
        """Return each row's (k + 1)-th smallest distance, since one may be a self-match."""
        if distances.shape[1] <= self._k:
            return np.inf
        return np.partition(distances, self._k, axis=1)[:, self._k]


def search_cells(
    visits: Iterator[pa.RecordBatch], config: CellSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Find the nearest neighbours in each cell for the query rows, flagged by `asking`.

    Input must be grouped by `cell`, with the rows to index (flagged by `resident`) first.
    """
    indexed_cell_id, index = None, None
    for (cell_id, is_resident), group in groupby(
        _split_by_cell_and_role(visits), _get_cell_and_role
    ):
        batches = list(group) if is_resident else group
        if is_resident:
            indexed_cell_id, index = cell_id, CellIndex(
                pa.Table.from_batches(batches), config
            )
        if cell_id == indexed_cell_id:
            query_batches = (batch.filter(batch["asking"]) for batch in batches)
            yield from (index.nearest(batch) for batch in query_batches if len(batch))


def _split_by_cell_and_role(
    visits: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in visits:
        labels = 2 * np.asarray(batch["cell"]) + ~np.array(batch["resident"])
        for _, indices in _group_indices(labels):
            yield batch.slice(indices[0], len(indices))


def _get_cell_and_role(visits: pa.RecordBatch) -> tuple[int, bool]:
    return visits["cell"][0].as_py(), visits["resident"][0].as_py()


def _euclidean_distances(
    left: np.ndarray, right: np.ndarray, num_categorical: int
) -> np.ndarray:
    """Compute pairwise Euclidean distances, summing squares in column order so ties are exact.

    The last `num_categorical` columns hold category codes and are compared as if one-hot encoded.
    That distance is never less than the difference between the raw codes, so a tree built on the
    raw values never prunes a true neighbour.
    """
    sq_distances = np.zeros((len(left), len(right)))
    for axis, (a, b) in enumerate(zip(left.T, np.ascontiguousarray(right.T))):
        if axis >= left.shape[1] - num_categorical:
            sq_distances += np.not_equal.outer(a, b) * np.add.outer(
                np.sign(a), np.sign(b)
            )
        else:
            difference = np.subtract.outer(a, b)
            sq_distances += np.square(difference, out=difference)
    return np.sqrt(sq_distances, out=sq_distances)


def _bounding_box_distances(points: np.ndarray, box_points: np.ndarray) -> np.ndarray:
    """Return each point's distance to the bounding box of `box_points`."""
    offsets = points - np.minimum(
        np.maximum(points, box_points.min(axis=0)), box_points.max(axis=0)
    )
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (label, indices) pair for each distinct label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))
