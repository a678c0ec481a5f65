"""Pigeonhole signature generation and probe selection for partition-based set similarity joins.

Sets A and B with Jaccard similarity at least t differ in at most ``H = (1 - t) / (1 + t) * (|A| + |B|)`` elements.
Shingles are hash partitioned into segments. If two sets do not match exactly on a segment (depth 1), they have at
least one difference there; if they are not within one deletion either (depth 2), at least two. Probing any segments
whose depths sum to more than H therefore finds every similar set. See Deng, Li, Wen and Feng, "An efficient partition
based method for exact set similarity joins", 2015.

The segment count depends on the size band. A set is indexed in its own band, and probes that band and the one below
for sets no larger than itself. These are its two *placements*, with ids ``2 * node`` and ``2 * node + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from onefold.llm.arrays import (
    lengths_to_bounds,
    mix64,
    run_start_mask,
    bounds_to_segment_ids,
    ranges,
    segment_sums,
)
from onefold.llm.shingles import hash_shingle_sets
from onefold.llm.tasks import Columns, Rows, numpy_columns

BAND_RATIO = Fraction(8, 5)
SEGMENTS_PER_DIFFERENCE = Fraction(5, 4)
# Penalize empty segments: sets sharing one are unrelated and must all be compared, unlike a near-duplicate cluster.
EMPTY_LIST_COST = 1 << 20
MAX_SET_SIZE = 1 << 31
HALF_WORD_BITS = np.uint64(32)


class _Segmentation(NamedTuple):
    """A batch of placements split into segments, stored as per-placement, per-segment and per-shingle arrays."""

    text: np.ndarray
    visiting: np.ndarray
    size: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    filling: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class Partition:
    """The size bands and segments for a given Jaccard threshold and shingle width."""

    threshold: Fraction
    width: int

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size in each band. Bands are wide enough that similar sets are at most one band apart."""
        band_limits = [1]
        while band_limits[-1] < MAX_SET_SIZE:
            band_limits.append(
                math.ceil(band_limits[-1] * max(BAND_RATIO, 1 / self.threshold))
            )
        return np.array(band_limits)

    @property
    def segments_per_shingle(self) -> Fraction:
        return SEGMENTS_PER_DIFFERENCE * (1 - self.threshold) / self.threshold

    def _differences(
        self, size: np.ndarray, in_lower_band: np.ndarray, max_match_size: np.ndarray
    ) -> np.ndarray:
        """Return the maximum size of the symmetric difference between each placement's set and a similar set."""
        lower_band_limit = self._band_tops[self._band_tops.searchsorted(size) - 1]
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        return _multiply_floor(
            size + np.where(in_lower_band, lower_band_limit, max_match_size),
            max_diff_ratio,
        )

    def _cut(self, texts: Sequence[bytes]) -> _Segmentation:
        hashes, set_bounds = hash_shingle_sets(texts, self.width)
        set_sizes = np.diff(set_bounds)
        band_limits = self._band_tops
        bands = band_limits.searchsorted(set_sizes)
        probes_lower_band = (bands > 0) & (
            set_sizes <= _multiply_floor(band_limits[bands - 1], 1 / self.threshold)
        )
        text_ids, in_lower_band = np.column_stack(
            [set_sizes > 0, probes_lower_band]
        ).nonzero()
        size = set_sizes[text_ids]
        band = bands[text_ids] - in_lower_band
        num_segments = _multiply_floor(band_limits[band], self.segments_per_shingle) + 2
        bounds = lengths_to_bounds(num_segments)

        # Segments are hash ranges, so each is a contiguous slice of the sorted set. Its key is based on the slice sum.
        shingles = hashes[ranges(set_bounds[text_ids], size)]
        segment_ids = (
            (shingles >> HALF_WORD_BITS)
            * np.repeat(num_segments.astype(np.uint64), size)
        ) >> HALF_WORD_BITS
        counts = np.bincount(
            segment_ids.view(np.int64) + np.repeat(bounds[:-1], size),
            minlength=bounds[-1],
        )
        keys = mix64(ranges(band << 40, num_segments)) + segment_sums(
            shingles, lengths_to_bounds(counts)
        )
        return _Segmentation(
            text_ids,
            in_lower_band,
            size,
            bounds,
            keys.view(np.int64),
            counts,
            shingles.view(np.int64),
        )

    def describe(self, texts: Sequence[bytes]) -> Rows:
        """Return the set size and per-placement (non-empty segments, maximum differences) of each text with words."""
        segments = self._cut(texts)
        max_diffs = self._differences(
            segments.size,
            segments.visiting,
            _multiply_floor(segments.size, 1 / self.threshold),
        )
        text_starts = np.flatnonzero(segments.visiting == 0)
        stats = list(
            zip(
                segment_sums(segments.filling > 0, segments.bounds).tolist(),
                max_diffs.tolist(),
                strict=True,
            )
        )
        return (
            (segments.size[start], stats[start:end])
            for start, end in pairwise([*text_starts, len(stats)])
        )

    def filled_segments(self, batch: pa.RecordBatch) -> Columns:
        """Return the ``key`` and ``placement`` of each non-empty segment."""
        segments = self._cut(batch["text"].to_pylist())
        placements = np.repeat(
            2 * batch["node"].to_numpy()[segments.text] + segments.visiting,
            np.diff(segments.bounds),
        )
        return {
            "key": segments.keys[segments.filling > 0],
            "placement": placements[segments.filling > 0],
        }

    def signatures(self, batch: pa.RecordBatch) -> Columns:
        """Generate ``whole``-segment and single-deletion signatures for the placements in the ``open`` bitmask."""
        segments = self._cut(batch["text"].to_pylist())
        node, open_bits = (
            column[segments.text] for column in numpy_columns(batch, "node", "open")
        )
        segment = np.concatenate(
            [
                np.arange(len(segments.keys)),
                bounds_to_segment_ids(lengths_to_bounds(segments.filling)),
            ]
        )
        keys = segments.keys[segment]
        keys[len(segments.keys) :] -= segments.shingles
        placement_indices = bounds_to_segment_ids(segments.bounds)[segment]
        rows = np.flatnonzero((open_bits >> segments.visiting & 1)[placement_indices])
        placement_indices = placement_indices[rows]
        is_whole = rows < len(segments.keys)
        return {
            "key": keys[rows],
            "whole": is_whole,
            "empty": segments.filling[segment[rows]] == np.where(is_whole, 0, 1),
            "placement": (2 * node + segments.visiting)[placement_indices],
            "segment": segment[rows] - segments.bounds[placement_indices],
            "depths": (
                self._differences(segments.size, segments.visiting, segments.size) + 1
            )[placement_indices],
        }


def allocate(signatures: pa.Table) -> Columns:
    """Select the cheapest posting lists (``key``, ``whole``) for each ``node`` to probe that reach its ``depths``.

    Each signature row includes the number of indexed sets that contain it as a whole segment (``wholes``) and as a
    single deletion (``deletions``). Depth is allocated greedily by cost, and a segment must get depth 1 before depth 2.
    """
    signatures = signatures.sort_by(
        [("placement", "ascending"), ("segment", "ascending"), ("whole", "descending")]
    )
    key, whole, empty, placement, depths, wholes, deletions = numpy_columns(
        signatures,
        "key",
        "whole",
        "empty",
        "placement",
        "depths",
        "wholes",
        "deletions",
    )
    matches = wholes - (whole & (placement % 2 == 0))
    segment_bounds = np.append(np.flatnonzero(whole), len(whole))
    weight = np.where(empty, EMPTY_LIST_COST, 1)
    cost1 = (weight * matches)[whole]
    cost2 = segment_sums(weight * np.where(whole, deletions, matches), segment_bounds)

    group_ids = np.repeat(placement[whole], 2)
    costs = np.column_stack([cost1, np.maximum(cost1, cost2)]).ravel()
    rank_in_group = ranges(
        0, np.diff(np.flatnonzero(run_start_mask(group_ids)), append=len(group_ids))
    )
    selected = np.lexsort((costs, group_ids))[
        rank_in_group < np.repeat(depths[whole], 2)
    ]
    probe_depth = np.bincount(selected // 2, minlength=len(cost1))[
        bounds_to_segment_ids(segment_bounds)
    ]

    whole_probes = np.flatnonzero(
        (probe_depth >= np.where(whole, 1, 2)) & (matches > 0)
    )
    rows = np.concatenate(
        [whole_probes, np.flatnonzero(whole & (probe_depth == 2) & (deletions > 0))]
    )
    return {
        "key": key[rows],
        "whole": np.arange(len(rows)) < len(whole_probes),
        "node": placement[rows] // 2,
    }


def _multiply_floor(counts: np.ndarray, factor: Fraction) -> np.ndarray:
    """Return ``floor(counts * factor)`` using exact integer arithmetic."""
    return counts * factor.numerator // factor.denominator
