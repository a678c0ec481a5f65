"""Suffix trees for a batch of texts, with constant-time longest common prefix queries between suffixes of a text.

See Ukkonen, "On-line construction of suffix trees", 1995, and Bender and Farach-Colton, "The LCA problem revisited",
2000.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from onefold.llm.arrays import lengths_to_bounds, run_start_mask

END = 0


class RangeMinimumTable:
    """Sparse table that answers range minimum queries of up to ``max_length`` values with two overlapping lookups."""

    def __init__(self, values: np.ndarray, max_length: int) -> None:
        self._levels = np.empty((int(max_length).bit_length(), len(values)), np.int32)
        self._levels[0] = values
        for level, (prev_row, next_row) in enumerate(pairwise(self._levels)):
            half = 1 << level
            np.minimum(prev_row[:-half], prev_row[half:], out=next_row[:-half])
            next_row[-half:] = prev_row[-half:]

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range ``[first, last]``."""
        level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        row_offset = level * self._levels.shape[1]
        flat = self._levels.ravel()
        return np.minimum(
            flat[row_offset + first], flat[row_offset + last + 1 - (1 << level)]
        )

    def next_smaller(self) -> np.ndarray:
        """Return the index of the next smaller value for each element. Values must be distinct.

        If there is none closer than ``max_length``, the returned index is at least ``max_length`` positions ahead.
        """
        values = self._levels[0]
        indices = np.arange(1, len(values) + 1)
        for level in reversed(range(len(self._levels))):
            indices += (
                self._levels[level].take(indices, mode="clip") > values
            ) << level
        return indices


class SuffixTrees:
    """One suffix tree per text. ``bounds`` delimits the texts in ``symbols``; each has exactly one ``END``, at its end.

    Attributes:
        ranks: Euler tour index of each suffix. Within a text, ranks follow the lexicographic order of the suffixes.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        parent, depth, suffix_start = (
            np.array(column, np.int64)
            for column in _build_trees(symbols.tolist(), bounds.tolist())
        )
        entry, steps = _euler_tour(
            parent, depth, symbols[suffix_start + depth[parent]], leaves=len(symbols)
        )
        tour = np.empty(steps[len(symbols)], np.int32)
        tour[entry], tour[entry + steps - 1] = depth, depth[parent]
        self.ranks = entry[: len(symbols)]
        self._depths = RangeMinimumTable(
            tour, min(4 * np.diff(bounds).max(), len(tour))
        )

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length (lowest common ancestor depth) for pairs of distinct suffixes of one text."""
        left, right = self.ranks[left], self.ranks[right]
        return self._depths.between(np.minimum(left, right), np.maximum(left, right))


def _build_trees(
    symbols: list[int], bounds: list[int]
) -> tuple[list[int], list[int], list[int]]:
    """Run Ukkonen's algorithm and return each node's parent, string depth and the start of a suffix in its subtree.

    Leaves are indexed by their suffix's start offset and stay open-ended. The node after the last leaf is a super-root
    that is the parent of every tree's root.
    """
    super_root = len(symbols)
    parent = [super_root] * (super_root + 1)
    depth = [super_root] * super_root + [0]
    suffix_start = [*range(super_root), 0]
    suffix_link: list[int] = [super_root] * (super_root + 1)
    children: list = [None] * (super_root + 1)

    def add_node(
        parent_node: int, length: int, suffix: int, child_nodes: dict[int, int]
    ) -> int:
        suffix_link.append(len(parent))
        parent.append(parent_node)
        depth.append(length)
        suffix_start.append(suffix)
        children.append(child_nodes)
        return suffix_link[-1]

    for suffix, stop in pairwise(bounds):
        node = add_node(super_root, 0, suffix, {})
        for end in range(suffix, stop):
            symbol, pending_node = symbols[end], super_root
            while suffix <= end:
                first_symbol = symbols[suffix + depth[node]]
                child = children[node].setdefault(first_symbol, suffix)
                if child == suffix:
                    branch_node = node
                elif depth[child] <= (length := end - suffix):
                    node = child
                    continue
                elif (edge_symbol := symbols[suffix_start[child] + length]) == symbol:
                    suffix_link[pending_node] = node
                    break
                else:
                    branch_node = add_node(
                        node, length, suffix, {edge_symbol: child, symbol: suffix}
                    )
                    children[node][first_symbol] = parent[child] = branch_node
                parent[suffix] = suffix_link[pending_node] = branch_node
                pending_node = branch_node
                node = suffix_link[node]
                suffix += 1
    return parent, depth, suffix_start


def _euler_tour(
    parent: np.ndarray, depth: np.ndarray, first_symbol: np.ndarray, leaves: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's Euler tour entry index and subtree step count, visiting children in first-symbol order."""
    internal_nodes = leaves + 1 + np.argsort(depth[leaves + 1 :], kind="stable")
    top_down_edges = list(
        zip(
            (internal_nodes - leaves).tolist(),
            (parent[internal_nodes] - leaves).tolist(),
            strict=True,
        )
    )

    internal_steps = (
        2 + 2 * np.bincount(parent[:leaves] - leaves, minlength=len(parent) - leaves)
    ).tolist()
    for node, parent_node in reversed(top_down_edges):
        internal_steps[parent_node] += internal_steps[node]
    steps = np.concatenate([np.full(leaves, 2), internal_steps])

    siblings = np.argsort(parent * (first_symbol.max() + 1) + first_symbol)
    siblings = siblings[siblings != leaves]
    step_offsets = lengths_to_bounds(steps[siblings])[:-1]
    entry = np.zeros(len(parent), np.int64)
    entry[siblings] = (
        1
        + step_offsets
        - np.maximum.accumulate(step_offsets * run_start_mask(parent[siblings]))
    )

    internal_entry = entry[leaves:].tolist()
    for node, parent_node in top_down_edges:
        internal_entry[node] += internal_entry[parent_node]
    entry[leaves:] = internal_entry
    entry[:leaves] += entry[parent[:leaves]]
    return entry, steps
