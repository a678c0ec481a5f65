"""Detection of periodic runs: consecutive verbatim repeats, typical of looping generators and keyword spam.

Every run contains a period that is the longest Lyndon word at its position, under either ascending or descending word
order. Two candidates per word are therefore enough to find all runs; see Bannai et al., "The 'runs' theorem", 2017.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.arrays import (
    lengths_to_bounds,
    list_array,
    merged,
    bounds_to_segment_ids,
    ranges,
    segment_sums,
)
from onefold.llm.suffix_tree import END, RangeMinimumTable, SuffixTrees
from onefold.llm.tasks import annotate
from onefold.llm.words import VERBATIM, TokenizedTexts

TREE_BATCH_BYTES = 1 << 17
FINDINGS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text binary"


def find_periodic_runs(
    docs: DataFrame, *, least_words: int = 6, least_repeats: int = 4
) -> DataFrame:
    """Add ``n_words``, the periodic ``runs`` in each full ``text``, and ``collapsed_text`` with the repeats removed.

    Words are case-sensitive and split on ASCII whitespace. A run is a word sequence that cannot be extended in either
    direction with the same smallest ``period``, and whose ``length`` is at least ``least_words`` words and
    ``least_repeats`` periods. Runs may overlap or nest, and are sorted by ``start`` (a zero-based word index), then by
    period. The collapsed text drops each run's words after its first period and joins the rest with single spaces.

    Suffix trees are built for each text and its reverse, so lowest common ancestor queries can extend each candidate
    period in both directions in constant time. The cost is independent of how repetitive a text is, and no shuffle is
    needed. Texts are never split: a task needs about 800 bytes per word of its longest text.

    A null, empty or blank text has no words, no runs and an empty collapsed text. Rows, including duplicates, are
    processed independently, and empty input returns no rows. Other columns are preserved unless they collide with an
    output column.
    """
    if least_repeats < 2:
        raise ValueError("a run has at least two periods")
    analyze = partial(
        _analyze_texts, least_words=least_words, least_repeats=least_repeats
    )
    annotated = annotate(docs, analyze, FINDINGS_SCHEMA, batch_bytes=TREE_BATCH_BYTES)
    return annotated.withColumn(
        "collapsed_text", F.col("collapsed_text").cast("string")
    )


def find_runs(
    symbols: np.ndarray, bounds: np.ndarray, least_length: int, least_repeats: int
) -> np.ndarray:
    """Return ``(start, length, period)`` rows sorted by start and period. Takes :class:`SuffixTrees` input format."""
    forward_trees = SuffixTrees(symbols, bounds)
    text_ids = bounds_to_segment_ids(bounds)
    starts = bounds[:-1][text_ids]
    ends = bounds[1:][text_ids] - 1
    root_start, root_end = _find_lyndon_words(
        forward_trees.ranks, ends, np.diff(bounds).max()
    )
    right_extension = forward_trees.common_lengths(root_start, root_end)
    del forward_trees

    # In the reversed text, the symbols preceding position i start at rev_pos[i].
    rev_pos = starts + ends - np.arange(len(symbols))
    left_extension = SuffixTrees(symbols[rev_pos - 1], bounds).common_lengths(
        rev_pos[root_start], rev_pos[root_end]
    )

    period = root_end - root_start
    length = left_extension + period + right_extension
    run_indices = np.flatnonzero(
        length >= np.maximum(least_length, least_repeats * period)
    )
    start = (root_start - left_extension)[run_indices]
    _, unique_indices = np.unique(
        start * len(symbols) + period[run_indices], return_index=True
    )
    return np.column_stack([start, length[run_indices], period[run_indices]])[
        unique_indices
    ]


def _find_lyndon_words(
    ranks: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the longest Lyndon word at each position, under both sort orders.

    Each word ends where the next smaller suffix starts.
    """
    lyndon_ends = np.stack(
        [
            RangeMinimumTable(order, max_length).next_smaller()
            for order in (ranks, -ranks)
        ]
    )
    in_bounds = lyndon_ends < ends
    return in_bounds.nonzero()[1], lyndon_ends[in_bounds]


def _analyze_texts(
    texts: Sequence[bytes], least_words: int, least_repeats: int
) -> Iterator[tuple]:
    words = TokenizedTexts(texts, VERBATIM)
    strings = words.strings()
    symbols = np.insert(
        strings.dictionary_encode().indices.to_numpy() + 1, words.bounds[1:], END
    )
    bounds = words.bounds + np.arange(len(words.bounds))
    runs = find_runs(symbols, bounds, least_words, least_repeats)
    start, length, period = runs.T

    keep_mask = np.ones(len(symbols), bool)
    repeat_starts, repeat_ends = merged(start + period, start + length)
    keep_mask[ranges(repeat_starts, repeat_ends - repeat_starts)] = False
    keep_mask = keep_mask[symbols != END]
    remaining = list_array(
        strings.filter(keep_mask),
        lengths_to_bounds(segment_sums(keep_mask, words.bounds)),
    )
    collapsed = pc.binary_join(remaining, pa.scalar(b" ", strings.type))

    run_bounds = start.searchsorted(bounds)
    runs[:, 0] -= bounds[bounds_to_segment_ids(run_bounds)]
    run_tuples = list(map(tuple, runs.tolist()))
    runs_per_text = (run_tuples[slice(*span)] for span in pairwise(run_bounds))
    return zip(words.counts.tolist(), runs_per_text, collapsed.to_pylist(), strict=True)
