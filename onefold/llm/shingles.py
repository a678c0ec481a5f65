"""Vectorized word shingling. A text with at least one word but fewer than the shingle width forms a single shingle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from onefold.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_bounds,
    mix64,
    run_start_mask,
    ranges,
    segment_sums,
)
from onefold.llm.words import NON_BLANK, TokenizedTexts


def hash_shingle_sets(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes (stable across batches) and the set bounds."""
    words = TokenizedTexts(texts, NON_BLANK)
    padded, starts, bounds = _build_padded_layout(words, words.hashes(), width)
    hashes = padded[width - 1 :].copy()
    for offset in range(width - 1):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    return _deduplicate_sets(mix64(hashes[starts]), bounds)


def encode_shingle_sets(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hash_shingle_sets`, but return collision-free dictionary codes, valid only within this batch."""
    words = TokenizedTexts(texts, NON_BLANK)
    padded, starts, bounds = _build_padded_layout(
        words, words.strings().dictionary_encode().indices.to_numpy() + 1, width
    )
    shingles = binary_array(
        padded[starts[:, None] + np.arange(width)].ravel(),
        width * np.arange(len(starts) + 1),
    )
    return _deduplicate_sets(
        shingles.dictionary_encode().indices.to_numpy().astype(np.int64), bounds
    )


def _build_padded_layout(
    words: TokenizedTexts, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-word values zero-padded after each text, the shingle start offsets, and the per-text bounds."""
    padded = np.insert(values, np.repeat(words.bounds[1:], width - 1), 0)
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    return (
        padded,
        ranges(words.bounds[:-1] + (width - 1) * np.arange(len(counts)), counts),
        lengths_to_bounds(counts),
    )


def _deduplicate_sets(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[bounds[bounds < len(values)]] = True
    return values[is_first], lengths_to_bounds(segment_sums(is_first, bounds))
