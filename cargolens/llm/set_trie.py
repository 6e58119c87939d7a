"""A trie of globally ordered sets for batched Jaccard similarity search.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once.
A subtree is pruned for a probe when its current overlap, plus the smaller of the two sides'
remaining weights, is below the overlap required for even the smallest set in the subtree.
"""

from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np


class WeightedSets(NamedTuple):
    """Weighted sets in CSR layout: set i is `ranks[offsets[i]:offsets[i + 1]]`, sorted ascending.

    Each rank has a weight. A set's size can exceed its total weight because the size also counts
    elements unique to that set.
    """

    sizes: np.ndarray
    offsets: np.ndarray
    ranks: np.ndarray
    weights: np.ndarray


class _Node(NamedTuple):
    """A path-compressed node, with the sets that end at it and pruning bounds for its subtree."""

    tokens: list[int]
    ending: list[int]
    children: list["_Node"]
    least_size: int
    longest_rest: int


class SetTrie:
    """A trie of non-empty sets. Tokens are indices into the sorted distinct ranks."""

    def __init__(self, sets: WeightedSets):
        self._sizes = sets.sizes
        self._ranks, tokens = np.unique(sets.ranks, return_inverse=True)
        self._weights = np.zeros(len(self._ranks))
        self._weights[tokens] = sets.weights
        self._roots: list[_Node] = []

        paths = [path.tolist() for path in np.split(tokens, sets.offsets[1:-1])]
        cum_weights = np.append(0, np.cumsum(sets.weights))
        stack = [(self._roots, sorted(range(len(paths)), key=paths.__getitem__), 0)]
        while stack:
            siblings, subtree_members, depth = stack.pop()
            for _, group in groupby(
                subtree_members, key=lambda member: paths[member][depth]
            ):
                members = list(group)
                path = commonprefix(
                    [paths[members[0]][depth:], paths[members[-1]][depth:]]
                )
                terminal_members = [
                    member
                    for member in members
                    if len(paths[member]) == depth + len(path)
                ]
                suffix_weights = (
                    cum_weights[sets.offsets[1:][members]]
                    - cum_weights[sets.offsets[members] + depth]
                )
                siblings.append(
                    _Node(
                        path,
                        terminal_members,
                        [],
                        sets.sizes[members].min(),
                        suffix_weights.max(),
                    )
                )
                stack.append(
                    (
                        siblings[-1].children,
                        members[len(terminal_members) :],
                        depth + len(path),
                    )
                )

    def search(
        self, probes: WeightedSets, percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (stored set index, matching probe indices, overlaps) tuples.

        A probe matches a stored set if their Jaccard similarity is at least `percent` / 100.
        """
        num_probes = len(probes.sizes)
        stride = len(self._ranks) + 1
        probe_indices = np.repeat(np.arange(num_probes), np.diff(probes.offsets))
        positions = np.searchsorted(self._ranks, probes.ranks, side="right")
        is_indexed = self._ranks[positions - 1] == probes.ranks
        membership = np.zeros((len(self._ranks), num_probes), bool)
        membership[positions[is_indexed] - 1, probe_indices[is_indexed]] = True
        search_keys = probe_indices * stride + positions
        cum_weights = np.append(0, np.cumsum(probes.weights))
        cum_totals = cum_weights[probes.offsets[1:]]

        def meets_threshold(
            overlaps: np.ndarray, candidates: np.ndarray, size: int
        ) -> np.ndarray:
            return (100 + percent) * overlaps >= percent * (
                probes.sizes[candidates] + size
            )

        stack = [
            (root, np.arange(num_probes), np.zeros(num_probes, np.int64))
            for root in self._roots
        ]
        while stack:
            node, candidates, overlaps = stack.pop()
            suffix_weights = (
                cum_totals[candidates]
                - cum_weights[
                    search_keys.searchsorted(candidates * stride + node.tokens[0] + 1)
                ]
            )
            upper_bounds = overlaps + np.minimum(suffix_weights, node.longest_rest)
            can_match = meets_threshold(upper_bounds, candidates, node.least_size)
            if not can_match.any():
                continue
            candidates = candidates[can_match]
            node_overlaps = self._weights[node.tokens] @ membership[node.tokens].take(
                candidates, axis=1
            )
            overlaps = overlaps[can_match] + node_overlaps.astype(np.int64)
            for member in node.ending:
                is_match = meets_threshold(overlaps, candidates, self._sizes[member])
                yield member, candidates[is_match], overlaps[is_match]
            stack += [(child, candidates, overlaps) for child in node.children]
