"""Distributed suffix sorting by prefix doubling, up to a given length.

See Manber and Myers, "Suffix arrays", 1993, and for discarding unique suffixes Dementiev, Kärkkäinen, Mehnert and
Sanders, "Better external memory suffix array construction", 2008.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.arrays import binary_array
from onefold.llm.scratch import ScratchSpace
from onefold.llm.stretches import StretchBatch
from onefold.llm.tasks import Columns, map_texts
from onefold.operators.joins import lookup_join

EXPANDED_TASK_BYTES = 2 << 20
SUFFIX_SCHEMA = "position bigint, steps tinyint"


def find_tied_suffixes(
    stretches: DataFrame, length: int, max_prefix_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Find suffixes at the open windows of ``stretches`` that share their first ``length`` bytes with another suffix.

    Returns each suffix's ``position``, its ``rank`` when sorted by those bytes, and ``is_first``, which marks the
    lowest position within a rank. The initial sort uses a prefix of at most ``max_prefix_bytes``. Each later step
    sorts by the pair (rank, rank at an offset), doubling the prefix length that a rank represents. Unique suffixes
    are discarded, along with the suffixes that would be paired with them.
    """
    prefix_lengths = [length]
    while prefix_lengths[0] > max_prefix_bytes:
        prefix_lengths.insert(0, -(-prefix_lengths[0] // 2))
    offsets = [longer - shorter for shorter, longer in pairwise(prefix_lengths)]

    # Nearly every byte expands to a row, so the input file splits would give far too few partitions.
    num_partitions = (
        stretches.agg(F.sum("size")).first()[0] or 0
    ) // EXPANDED_TASK_BYTES + 1
    df = stretches.repartition(num_partitions, "position")
    prefixes = map_texts(
        df,
        partial(_extract_prefixes, prefix_lengths[0], offsets),
        f"{SUFFIX_SCHEMA}, head binary",
    )
    rank_table, ranked = _rerank_suffixes(prefixes, ["head"], scratch)
    for step, offset in enumerate(offsets, 1):
        if rank_table.isEmpty():
            break
        heads = ranked.filter(F.col("steps") >= step).selectExpr(
            "position", "steps", "rank AS head"
        )
        tails = ranked.selectExpr(f"position - {offset} AS position", "rank AS tail")
        rank_pairs = scratch.table(heads.join(tails, "position"), "rank-pairs")
        scratch.drop(rank_table)
        rank_table, ranked = _rerank_suffixes(rank_pairs, ["head", "tail"], scratch)
        scratch.drop(rank_pairs)
    return ranked.drop("steps")


def _extract_prefixes(size: int, offsets: list[int], batch: pa.RecordBatch) -> Columns:
    """Return the ``size``-byte prefix and the number of doubling ``steps`` for each position that needs a rank."""
    stretches = StretchBatch(batch)
    steps = np.where(stretches.is_open, len(offsets), -1).astype(np.int8)
    for step, offset in reversed(list(enumerate(offsets))):
        tail_starts = np.flatnonzero(steps > step) + offset
        steps[tail_starts] = np.maximum(steps[tail_starts], step)
    starts = np.flatnonzero(steps >= 0)
    heads = binary_array(
        sliding_window_view(stretches.data, size)[starts].ravel(),
        size * np.arange(len(starts) + 1),
    )
    return {
        "position": stretches.positions(starts),
        "steps": steps[starts],
        "head": heads,
    }


def _rerank_suffixes(
    suffixes: DataFrame, key: list[str], scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Sort suffixes by ``key`` and rank each group of ties by the row id of its first member.

    Returns the backing scratch table and the ranked suffixes.

    Position is part of the sort order so that a hot key is spread across partitions. Each sorted batch is ranked
    independently. Its first and last runs may cross a batch boundary, so they retain their key and are merged on it.
    """
    sort_cols = [*key, "position"]
    dtypes = dict(suffixes.dtypes)
    sorted_df = suffixes.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    schema = ", ".join(
        [
            SUFFIX_SCHEMA,
            "rank bigint, is_first boolean",
            *(f"{name} {dtypes[name]}" for name in key),
        ]
    )
    runs = sorted_df.withColumn("place", F.monotonically_increasing_id()).mapInArrow(
        partial(_rank_runs, key), schema
    )
    rank_table = scratch.table(runs, "ranks")

    boundaries = rank_table.filter("head IS NOT NULL")
    ties = (
        boundaries.groupBy(*key)
        .agg(F.min("rank").alias("least"), F.count("*").alias("ties"))
        .filter("ties > 1")
    )
    merged = lookup_join(boundaries, ties, key).selectExpr(
        "position", "steps", "least AS rank", "is_first AND rank = least AS is_first"
    )
    return rank_table, rank_table.filter("head IS NULL").drop(*key).union(
        scratch.table(merged, "run-ends")
    )


def _rank_runs(
    key: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_run_start = np.ones(len(batch), bool)
        is_run_start[1:] = np.any(
            [pc.not_equal(batch[k][1:], batch[k][:-1]).to_numpy(False) for k in key],
            axis=0,
        )
        run_ids = np.cumsum(is_run_start) - 1
        is_interior = (run_ids > 0) & (run_ids < run_ids[-1])
        keep_indices = np.flatnonzero(
            ~(is_interior & is_run_start & np.roll(is_run_start, -1))
        )
        columns = {
            **{name: batch[name].take(keep_indices) for name in ("position", "steps")},
            "rank": batch["place"].to_numpy()[is_run_start][run_ids[keep_indices]],
            "is_first": is_run_start[keep_indices],
            **{
                name: batch[name].take(
                    pa.array(keep_indices, mask=is_interior[keep_indices])
                )
                for name in key
            },
        }
        yield pa.RecordBatch.from_pydict(columns)
