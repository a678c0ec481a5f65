"""Simple-8b codec that bit-packs ids into 64-bit words, in blocks that can be decoded together or independently.

The top four bits of a word select the layout of the other sixty, with the first id in the lowest bits; see Anh and
Moffat, "Index compression using 64-bit words", 2010. To keep one rare token from widening every slot in its word, an
all-ones slot is an *escape* code: the actual id is the next entry in a separate list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from onefold.llm.arrays import lengths_to_bounds

# Slots per word and bits per slot, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60
BLOCK_IDS = 1024
CACHED_IDS = 128 * BLOCK_IDS


class EncodedBlocks(NamedTuple):
    """Encoded blocks of ``BLOCK_IDS`` ids each. The last block is zero-padded.

    Attributes:
        word_offsets, escape_offsets: Start offset of each block in ``words`` and ``escapes``, plus a final end offset.
    """

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned ids of up to 32 bits. Escaped values keep the dtype of ``ids``."""
    ids = np.pad(ids, (0, -len(ids) % BLOCK_IDS))
    candidates = np.concatenate(
        list(
            map(
                _choose_selectors,
                np.split(ids, range(CACHED_IDS, len(ids), CACHED_IDS)),
            )
        )
    )
    starts = _find_word_starts(candidates)
    selectors = candidates[starts]
    words = selectors.astype(np.uint64) << np.uint64(PAYLOAD_BITS)
    escaped = np.zeros(len(ids), bool)
    for word_indices, shifts, escape_code in _get_selector_layouts(selectors):
        slots = sliding_window_view(ids, len(shifts))[starts[word_indices]].astype(
            np.uint64
        )
        word, slot = (slots >= escape_code).nonzero()
        escaped[starts[word_indices[word]] + slot] = True
        words[word_indices] |= np.minimum(slots, escape_code) @ (np.uint64(1) << shifts)
    escaped = np.flatnonzero(escaped)
    block_bounds = np.arange(0, len(ids) + 1, BLOCK_IDS)
    return EncodedBlocks(
        starts.searchsorted(block_bounds),
        escaped.searchsorted(block_bounds),
        words,
        ids[escaped],
    )


def decode(encoded: EncodedBlocks, start: int, stop: int) -> np.ndarray:
    """Decode the ids in ``[start, stop)`` as unsigned 32-bit integers, reading only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
    ]
    selectors = (words >> np.uint64(PAYLOAD_BITS)).astype(np.uint8)
    starts = lengths_to_bounds(COUNTS[selectors])
    ids = np.zeros(starts[-1], "<u4")
    escaped = np.zeros(starts[-1], bool)
    for word_indices, shifts, escape_code in _get_selector_layouts(selectors):
        selected_words = words[word_indices]
        positions = starts[word_indices]
        for slot, shift in enumerate(shifts):
            values = (selected_words >> shift) & escape_code
            ids[slot:][positions] = values
            escaped[slot:][positions[values == escape_code]] = True
    ids[escaped] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def _get_selector_layouts(
    selectors: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray, np.uint64]]:
    """Return (word indices, slot shifts, escape code) for each selector in use that has a nonzero width."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ).tolist()
    return [
        (
            np.flatnonzero(selectors == s),
            np.uint64(np.arange(COUNTS[s]) * WIDTHS[s]),
            np.uint64(2 ** WIDTHS[s] - 1),
        )
        for s in used_selectors
    ]


def _choose_selectors(ids: np.ndarray) -> np.ndarray:
    """Choose the selector with the fewest bits per id for a word starting at each position, with at most one escape."""
    bits_per_id = np.stack([64 / COUNTS, (64 + 8 * ids.itemsize) / COUNTS], axis=1)
    options_by_score = np.argsort(-bits_per_id, axis=None, kind="stable")
    scores = np.argsort(options_by_score).astype(np.uint8).reshape(bits_per_id.shape)

    blocks = ids.reshape(-1, BLOCK_IDS)
    best_scores = np.zeros(blocks.shape, np.uint8)
    cum_overflows = np.zeros((len(blocks), BLOCK_IDS + 1), np.uint8)
    for selector in reversed(range(len(COUNTS))):
        count = int(COUNTS[selector])
        width = int(WIDTHS[selector])
        # The uint8 sums wrap around, but their differences stay exact because every word has fewer than 256 slots.
        np.cumsum(
            (blocks >= max(2**width - 1, 1)).view(np.uint8),
            axis=1,
            dtype=np.uint8,
            out=cum_overflows[:, 1:],
        )
        overflows = cum_overflows[:, count:] - cum_overflows[:, :-count]
        new_scores = (overflows == 0) * scores[selector, 0] + (overflows == 1) * (
            scores[selector, 1] * (width > 0)
        )
        if not new_scores.any():
            break
        in_bounds_scores = best_scores[:, : BLOCK_IDS - count + 1]
        np.maximum(in_bounds_scores, new_scores, out=in_bounds_scores)
    return (options_by_score // 2).astype(np.uint8)[best_scores.ravel()]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first id, advancing all blocks by one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[positions % BLOCK_IDS != 0]
    return np.flatnonzero(is_word_start)
