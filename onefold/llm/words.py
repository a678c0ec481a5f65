"""Batch word tokenization, with words stored as offsets into a single byte array."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from onefold.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_bounds,
    sliding_uint64_view,
    mix64,
    ranges,
    segment_sums,
)

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Matches runs of digits, ASCII letters and non-ASCII characters, splitting decoded text the same way as ALPHANUMERIC.
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and then replaces separator bytes with spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


ALPHANUMERIC = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
NON_BLANK = _build_translation_table(rb"[\x20\x09-\x0D]")
VERBATIM = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))


class TokenizedTexts:
    """UTF-8 texts split into words. ``ALPHANUMERIC`` and ``NON_BLANK`` also lowercase; ``VERBATIM`` preserves case.

    Attributes:
        data: The normalized texts, with a space before each and padding after the last.
        starts, ends: The start and end offsets of each word in ``data``.
        bounds: Text ``i`` contains the words from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = self.data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self.starts, lengths_to_bounds([len(text) + 1 for text in texts])
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def strings(self) -> pa.Array:
        """Return the words as byte strings."""
        return binary_array(
            self.data[self.data != SPACE], lengths_to_bounds(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        windows = sliding_uint64_view(self.data)
        lengths = self.lengths
        hashes = (
            mix64(windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_block_counts)
        offset = 8 * ranges(1, extra_block_counts)
        blocks = (
            windows[self.starts[word_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_word_idx] += segment_sums(
            mix64(blocks ^ mix64(offset)), lengths_to_bounds(extra_block_counts)
        )
        return hashes

    def joined(self) -> list[bytes]:
        """Rebuild each text from its words, with a single space after each word."""
        keep = self.data != SPACE
        keep[self.ends] = True
        return binary_array(
            self.data[keep], lengths_to_bounds(self.lengths + 1)[self.bounds]
        ).to_pylist()
