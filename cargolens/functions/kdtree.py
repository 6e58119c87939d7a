"""A k-d tree over NumPy arrays, used inside tasks to keep near points together."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import cloudpickle

# Tasks carry this module with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (node, axis, value, id). Node n has the children 2n and 2n + 1, and the root is node 1.
Split = tuple[int, int, float, int]

# Rounding must never make a box look farther away than a point inside it.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9

# Deep nodes are halved, so that every node's number fits into 64 bits.
_MAX_UNBALANCED_DEPTH = 40
_MAX_DEPTH = 62


def compute_mean_splits(
    points: np.ndarray, ids: np.ndarray, leaf_points: float, node: int = 1
) -> Iterator[Split]:
    """Cut at the mean of the axis that varies most, until no part has more than `leaf_points`.

    Far outliers dominate both variance and mean, and so get parts of their own. Left scattered
    among the other points, each would have to search all parts for its neighbours.
    """
    if len(ids) <= max(1, leaf_points) or node.bit_length() > _MAX_DEPTH:
        return
    axis = int(points.var(axis=0).argmax())
    values = points[:, axis]
    upper, last_id = values > values.mean(), 0
    if node.bit_length() > _MAX_UNBALANCED_DEPTH or upper.all() or not upper.any():
        last = np.lexsort((ids, values))[(len(ids) - 1) // 2]
        last_id = int(ids[last])
        upper = _is_above_split(values, ids, values[last], last_id)
    if upper.any():
        yield node, axis, float(
            values[~upper].max() / 2 + values[upper].min() / 2
        ), last_id
        yield from compute_mean_splits(
            points[~upper], ids[~upper], leaf_points, 2 * node
        )
        yield from compute_mean_splits(
            points[upper], ids[upper], leaf_points, 2 * node + 1
        )


def build_split_table(cuts: Iterable[Split]) -> np.ndarray:
    """The cuts as a plain array, ordered by node."""
    fields = [
        ("node", np.int64),
        ("axis", np.int32),
        ("value", np.float64),
        ("id", np.int64),
    ]
    return np.array(sorted(map(tuple, cuts)), fields)


class KdTree:
    """Divides space by a `cut_table` into boxes, its leaves, which are numbered from 0."""

    def __init__(self, table: np.ndarray):
        self._table = table
        self._nodes = np.ascontiguousarray(table["node"])
        children = np.concatenate([[1], 2 * self._nodes, 2 * self._nodes + 1])
        self._leaves = np.setdiff1d(children, self._nodes)

    def members(
        self, points: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """From left to right, each leaf that holds some of the points, with their indices."""
        pending = [(1, np.arange(len(ids)))]
        while pending:
            node, who = pending.pop()
            if not len(who):
                continue
            if cut := self._cut_at(node):
                axis, value, last_id = cut
                upper = _is_above_split(points[who, axis], ids[who], value, last_id)
                pending += [(2 * node + 1, who[upper]), (2 * node, who[~upper])]
            else:
                yield int(self._leaves.searchsorted(node)), who

    def leaf_of(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to."""
        leaves = np.empty(len(ids), np.int64)
        for leaf, who in self.members(points, ids):
            leaves[who] = leaf
        return leaves

    def node_of(self, leaf: int) -> int:
        """The node at which further cuts of a leaf start."""
        return int(self._leaves[leaf])

    def leaves_near(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf that lies within the radius of some of the points, with their indices.

        The walk is depth first, so its memory does not grow with the number of leaves reached.
        """
        columns = np.ascontiguousarray(points.T)
        limit = np.square(radius * ROUNDING_TOLERANCE_FACTOR)
        pending = [(1, {}, np.arange(len(points)), np.zeros(len(points)))]
        while pending:
            node, box, who, squares = pending.pop()
            if not (cut := self._cut_at(node)):
                yield int(self._leaves.searchsorted(node)), who
                continue
            axis, value, _ = cut
            low, high = box.get(axis, (-np.inf, np.inf))
            values = columns[axis][who]
            gap = values - np.minimum(np.maximum(values, low), high)
            across = squares + (np.square(values - value) - np.square(gap))
            crosses = ~(across > limit[who])
            sides = [((low, value), values <= value), ((value, high), values >= value)]
            for child, (bounds, inside) in enumerate(sides, 2 * node):
                if len(near := np.flatnonzero(inside | crosses)):
                    to_child = np.where(inside, squares, across)[near]
                    pending.append((child, box | {axis: bounds}, who[near], to_child))

    def _cut_at(self, node: int) -> tuple[int, float, int] | None:
        at = self._nodes.searchsorted(node)
        is_cut = at < len(self._nodes) and self._nodes[at] == node
        return self._table[at].item()[1:] if is_cut else None


def _is_above_split(
    values: np.ndarray, ids: np.ndarray, value: float, last_id: int
) -> np.ndarray:
    """Which points lie above a cut. Those on it are divided by id."""
    return (values > value) | ((values == value) & (ids > last_id))
