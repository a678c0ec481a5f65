"""Track the corpus segments that contain candidate duplicate windows, and prune them without false negatives.

The corpus is the concatenation of all texts, and ``position`` is a byte offset into it. A window is the fixed-length
byte sequence starting at a position. A stretch is a row holding one contiguous segment: its ``position``, ``size`` and
``text``, plus the ``runs`` of candidate windows in it as a flat list of start and end offsets. Stretches never overlap.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.frames import union_all
from onefold.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_bounds,
    sliding_uint64_view,
    flatten_binary_array,
    list_array,
    merged,
    mix64,
    run_start_mask,
    ranges,
)
from onefold.llm.repeats import with_repeated_keys
from onefold.llm.scratch import ScratchSpace
from onefold.llm.tasks import Columns, map_groups, map_texts, numpy_columns
from onefold.operators.joins import lookup_join

MIN_ANCHOR_BYTES = 8
REGION_BYTES = 2 << 20
STRETCH_SCHEMA = "position bigint, size bigint, text binary, runs array<bigint>"
DIGEST_COLUMNS = ("digest_high", "digest_low")
SHARED, FIRST, CONTESTED = range(3)


class StretchBatch:
    """A batch of stretches flattened into one byte array. ``is_open`` marks where candidate windows start."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.data, self._bounds = flatten_binary_array(batch["text"])
        self._shifts = batch["position"].to_numpy() - self._bounds[:-1]
        runs = batch["runs"]
        endpoints = runs.flatten().to_numpy() + np.repeat(
            self._bounds[:-1], runs.value_lengths().to_numpy()
        )
        self.starts, self.ends = merged(endpoints[::2], endpoints[1::2])
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.starts] = is_boundary[self.ends] = True
        self.is_open = np.logical_xor.accumulate(is_boundary[:-1])

    def positions(self, offsets: np.ndarray) -> np.ndarray:
        """Convert ascending offsets in ``data`` to corpus positions."""
        return offsets + np.repeat(
            self._shifts, np.diff(offsets.searchsorted(self._bounds))
        )


def prefilter_by_anchor(
    stretches: DataFrame, length: int, anchor_bytes: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the stretches that still need suffix sorting, and the known duplicate runs (``position``, ``windows``).

    Each window gets a content-defined anchor (a minimizer), so equal windows have equal anchors. Adjacent windows
    usually share an anchor position and are grouped into a piece. Only the first occurrence of a piece needs sorting,
    and only if a different piece has the same anchor. Pieces are compared by 128 bits of SHA-256, so adversarial text
    cannot be mistaken for a duplicate. Anchors can use a weaker hash because collisions only add sorting work.
    """
    total_bytes = stretches.agg(F.sum("size")).first()[0] or 0
    pieces = with_repeated_keys(
        stretches,
        partial(_split_by_anchor, length, anchor_bytes),
        "key bigint, digest_high bigint, digest_low bigint, position bigint, windows int",
        expected_rows=2 * total_bytes / (length - anchor_bytes + 2),
    )
    shared_pieces = scratch.table(pieces, "pieces")
    first_pieces = shared_pieces.groupBy("key", *DIGEST_COLUMNS, "windows").agg(
        F.min("position").alias("position")
    )
    first_pieces = scratch.table(first_pieces.drop(*DIGEST_COLUMNS), "first-pieces")
    candidate_pieces = lookup_join(
        first_pieces, first_pieces.groupBy("key").count().filter("count > 1"), ["key"]
    )
    tagged_pieces = union_all(
        df.selectExpr(
            "position",
            "windows",
            f"{kind} AS kind",
            f"position div {REGION_BYTES} AS region",
        )
        for kind, df in (
            (SHARED, shared_pieces),
            (FIRST, first_pieces),
            (CONTESTED, candidate_pieces),
        )
    )
    runs = map_groups(
        tagged_pieces,
        ["region"],
        _find_window_runs,
        "position bigint, windows bigint, copied boolean",
    )
    runs = scratch.table(runs, "runs")
    scratch.drop(shared_pieces, first_pieces)

    remaining = with_runs(stretches.drop("runs"), runs.filter("NOT copied"))
    remaining = scratch.table(
        map_texts(remaining, partial(_trim_stretches, length), STRETCH_SCHEMA),
        "stretches",
    )
    return remaining, runs.filter("copied").drop("copied")


def with_runs(stretches: DataFrame, window_runs: DataFrame) -> DataFrame:
    """Inner join stretches (``position``, ``size``) to the runs (``position``, ``windows``) in them, adding ``runs``."""
    regions_expr = (
        f"sequence(position div {REGION_BYTES}, (position + size) div {REGION_BYTES})"
    )
    stretch_rows = stretches.selectExpr(
        "position", "0L AS windows", f"explode({regions_expr}) AS region"
    )
    run_rows = window_runs.selectExpr(
        "position", "windows", f"position div {REGION_BYTES} AS region"
    )
    assigned = map_groups(
        stretch_rows.union(run_rows),
        ["region"],
        _locate_runs,
        "position bigint, runs array<bigint>",
    )
    return stretches.join(
        assigned.groupBy("position").agg(
            F.flatten(F.collect_list("runs")).alias("runs")
        ),
        "position",
    )


def _split_by_anchor(length: int, anchor_bytes: int, batch: pa.RecordBatch) -> Columns:
    stretches = StretchBatch(batch)
    uint64_view = sliding_uint64_view(stretches.data)
    num_offsets = length - anchor_bytes + 1

    # A window's anchor starts at its minimum 8-byte hash. The low bits store the offset, so ties go to the leftmost.
    offset_mask = np.uint64(0xFFFFFFFF)
    minimizers = (uint64_view * GOLDEN_GAMMA & ~offset_mask) | np.arange(
        len(uint64_view), dtype=np.uint64
    )
    span = 1
    while step := min(span, num_offsets - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    boundaries = np.append(run_start_mask(minimizers), True)
    boundaries[stretches.starts] = boundaries[stretches.ends] = True
    boundaries = np.flatnonzero(boundaries)
    is_candidate = stretches.is_open[boundaries[:-1]]
    starts = boundaries[:-1][is_candidate]
    windows = np.diff(boundaries)[is_candidate]
    anchors = (minimizers[starts] & offset_mask).astype(np.int64)
    return {
        "key": _hash_ranges(uint64_view, anchors, anchors + anchor_bytes, anchor_bytes),
        **dict(
            zip(
                DIGEST_COLUMNS,
                _digests(
                    stretches.data.tobytes(), starts, starts + windows - 1 + length
                ),
                strict=True,
            )
        ),
        "position": stretches.positions(starts),
        "windows": windows,
    }


def _hash_ranges(
    uint64_view: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_length: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    last_offsets = ends - 8
    for offset in range(0, max_length, 8):
        hashes = mix64(hashes ^ uint64_view[np.minimum(starts + offset, last_offsets)])
    return hashes


def _digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the first 128 bits of each slice's SHA-256 digest as two int64 arrays."""
    digests = [
        sha256(data[start:end]).digest()
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 4).T[:2].copy()


def _find_window_runs(region: pa.Table) -> Columns:
    """Return the maximal runs of windows in duplicate pieces and in pieces that still need sorting."""
    position, windows, kind = numpy_columns(region, "position", "windows", "kind")
    is_duplicate = (kind == SHARED) & ~np.isin(
        position, position[kind == FIRST], kind="table"
    )
    duplicates, candidates = (
        merged(position[mask], (position + windows)[mask])
        for mask in (is_duplicate, kind == CONTESTED)
    )
    starts, ends = np.hstack([duplicates, candidates])
    return {
        "position": starts,
        "windows": ends - starts,
        "copied": np.arange(len(starts)) < len(duplicates[0]),
    }


def _locate_runs(region: pa.Table) -> Columns:
    position, windows = numpy_columns(region, "position", "windows")
    stretch_starts = np.sort(position[windows == 0])
    matched_starts, runs = _assign_runs(
        stretch_starts,
        *merged(position[windows > 0], (position + windows)[windows > 0]),
    )
    return {"position": matched_starts, "runs": runs}


def _trim_stretches(length: int, batch: pa.RecordBatch) -> Columns:
    """Trim stretches to the bytes covered by their candidate windows."""
    stretches = StretchBatch(batch)
    starts, inclusive_ends = merged(stretches.starts, stretches.ends + length - 2)
    sizes = inclusive_ends + 1 - starts
    return {
        "position": stretches.positions(starts),
        "size": sizes,
        "text": binary_array(
            stretches.data[ranges(starts, sizes)], lengths_to_bounds(sizes)
        ),
        "runs": _assign_runs(starts, stretches.starts, stretches.ends)[1],
    }


def _assign_runs(
    stretch_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Assign each sorted run to the last stretch starting at or before it. Return the matched starts and their runs."""
    base_offsets = stretch_starts[stretch_starts.searchsorted(starts, "right") - 1]
    group_starts = np.flatnonzero(run_start_mask(base_offsets))
    endpoints = np.column_stack([starts - base_offsets, ends - base_offsets]).ravel()
    return base_offsets[group_starts], list_array(
        endpoints, 2 * np.append(group_starts, len(starts))
    )
