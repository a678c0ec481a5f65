"""Suffix array for one shard of training text, with vectorized binary search over many queries."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np

from onefold.llm.arrays import merged, run_start_mask, ranges

SEPARATOR = 0


class SuffixArray:
    """Suffix array over positive symbols. ``SEPARATOR`` terminates a suffix, and the input must end with one.

    Suffixes are sorted in ascending order by at least their first ``depth`` symbols, which is the maximum search depth.

    Attributes:
        starts: Start offset of each suffix, in sorted order.
    """

    def __init__(self, symbols: np.ndarray, depth: float = math.inf) -> None:
        self._symbols = symbols
        self.starts = np.flatnonzero(symbols != SEPARATOR)
        offsets = np.arange(len(symbols))
        lengths = (
            np.minimum.accumulate(
                np.where(symbols == SEPARATOR, offsets, len(symbols))[::-1]
            )[::-1]
            - offsets
        )

        # Prefix doubling. Only re-sort suffixes that still tie with a neighbour and have symbols left to compare.
        ranks = np.zeros(len(symbols), np.int64)
        active = np.arange(len(self.starts))
        keys = symbols[self.starts]
        span = 1
        while len(active):
            order = np.argsort(keys)
            self.starts[active] = starts = self.starts[active][order]
            is_group_start = run_start_mask(keys[order])
            ranks[starts] = np.maximum.accumulate(active * is_group_start) + 1
            needs_sort = (
                ~(is_group_start & np.roll(is_group_start, -1))
                & (lengths[starts] >= span)
                & (span < depth)
            )
            active = active[needs_sort]
            starts = starts[needs_sort]
            keys = ranks[starts] * len(symbols) + ranks[starts + span]
            span *= 2

    def search(
        self, query: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Search for the longest match of every suffix of ``query``, which must end with ``SEPARATOR``.

        For each prefix length 1, 2, ..., yield the length, the query suffixes whose prefix of that length matches,
        and the matching range ``low:high`` of :attr:`starts` for each of them.
        """
        suffixes = np.flatnonzero(query != SEPARATOR)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.starts))
        length = 0
        while len(suffixes):
            targets = query[suffixes + length]
            low = self._bisect(low, high, length, targets)
            high = self._bisect(low, high, length, targets + 1)
            is_match = (low < high) & (targets != SEPARATOR)
            suffixes = suffixes[is_match]
            low = low[is_match]
            high = high[is_match]
            length = length + 1
            yield length, suffixes, low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's lower bound at offset ``depth``. Suffixes in a range must be equal before that offset."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self._symbols[self.starts[middle] + depth] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


class MatchExtender:
    """Extends matches of ``width`` symbols to their full length in near-linear time.

    Builds a combined suffix array over the matched regions of the shard and the query. The longest match of a shard
    suffix is then with the nearest query suffix before or after it in sorted order.

    Attributes:
        lengths: Length of the longest match at each of ``starts``, which must be ascending.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        query: np.ndarray,
        query_starts: np.ndarray,
        width: int,
    ) -> None:
        self._places, shard_symbols = _extract_covered_symbols(symbols, starts, width)
        query_offsets, query_symbols = _extract_covered_symbols(
            query, query_starts, width
        )
        combined = np.concatenate([shard_symbols, query_symbols, [SEPARATOR]])
        # Terminate each segment with a unique sentinel so that no two suffixes are equal.
        ends = np.flatnonzero(combined[:-1] == SEPARATOR)
        combined[ends] = combined.max() + 1 + np.arange(len(ends))
        order = SuffixArray(combined).starts
        in_query = order >= len(shard_symbols)
        ranks = np.argsort(order)
        self._joint = combined.tolist()
        self._query_order = order[in_query]
        self._sources = query_offsets[self._query_order - len(shard_symbols)]

        lcp = _build_lcp_array(self._joint, order, ranks)
        prev_query_lcp = _segmented_running_min(lcp, in_query)
        next_query_lcp = _segmented_running_min(np.roll(lcp, -1)[::-1], in_query[::-1])[
            ::-1
        ]
        self.lengths = np.maximum(prev_query_lcp, next_query_lcp)[
            ranks[self._places.searchsorted(starts)]
        ]

    def first_source(self, start: int, length: int) -> int:
        """Return the first query offset at which the given shard match occurs."""

        def get_prefix(offset: int) -> list[int]:
            return self._joint[offset : offset + length]

        target = get_prefix(self._places.searchsorted(start))
        low, high = (
            bisect_fn(self._query_order, target, key=get_prefix)
            for bisect_fn in (bisect_left, bisect_right)
        )
        return self._sources[low:high].min()


def _extract_covered_symbols(
    symbols: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and symbols covered by the windows, with a separator after each contiguous segment."""
    starts, ends = merged(starts, starts + width)
    offsets = ranges(starts, ends - starts + 1)
    covered = symbols[offsets]
    covered[offsets.searchsorted(ends)] = SEPARATOR
    return offsets, covered


def _build_lcp_array(
    symbols: list[int], order: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Advancing one position in the text reduces the LCP by at most one.
    See Kasai, Lee, Arimura, Arikawa and Park, "Linear-time longest-common-prefix computation in suffix arrays", 2001.
    """
    lcp, length = [], 0
    for start, prev_start in enumerate(np.append(len(order), order)[ranks].tolist()):
        while symbols[start + length] == symbols[prev_start + length]:
            length += 1
        lcp.append(length)
        length -= length > 0
    return np.array(lcp)[order]


def _segmented_running_min(
    values: np.ndarray, is_segment_end: np.ndarray
) -> np.ndarray:
    """Return the running minimum, reset after each segment end. All values must be less than ``len(values)``."""
    shifts = (np.cumsum(is_segment_end) - is_segment_end) * len(values)
    return np.minimum.accumulate(values - shifts) + shifts
