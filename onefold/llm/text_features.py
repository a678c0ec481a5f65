"""Language-agnostic document statistics that distinguish prose from menus, markup, all-caps and repetitive text."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from onefold.llm.arrays import (
    mix64,
    run_start_mask,
    bounds_to_segment_ids,
    segment_sums,
)
from onefold.llm.words import ALPHANUMERIC, NON_BLANK, SPACE, TokenizedTexts

PROSE_PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "blank_share": string.whitespace.encode(),
    "prose_mark_share": PROSE_PUNCTUATION.encode(),
    "exclamation_share": b"!?",
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in PROSE_PUNCTUATION
    ),
    "non_ascii_share": bytes(range(128, 256)),
}
BYTE_FEATURES = ("bytes", "byte_entropy", *BYTE_CLASSES)
WORD_FEATURES = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "symbol_word_share",
    "marked_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
)
LINE_FEATURES = (
    "mean_line_bytes",
    "repeated_line_share",
    "repeated_line_byte_share",
    "sentence_line_share",
)
FEATURES = (*BYTE_FEATURES, *WORD_FEATURES, *LINE_FEATURES)

SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20
SENTENCE_ENDS = (b".", b"?", b"!", b'"')
HASH_BITS = np.uint64(40)


def text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of ``FEATURES`` per UTF-8 text. All features are 0 for an empty text."""
    return np.column_stack(
        [
            *_byte_features(texts),
            *_word_features(texts),
            list(map(_line_features, texts)),
        ]
    )


def _byte_features(texts: Sequence[bytes]) -> list[np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    sizes = counts.sum(axis=1)
    divisor = np.maximum(sizes, 1)
    entropy = (
        np.log2(divisor)
        - (counts * np.log2(np.maximum(counts, 1))).sum(axis=1) / divisor
    )
    return [
        sizes,
        entropy,
        *(
            counts[:, list(members)].sum(axis=1) / divisor
            for members in BYTE_CLASSES.values()
        ),
    ]


def _word_features(texts: Sequence[bytes]) -> list[np.ndarray]:
    words = TokenizedTexts(texts, NON_BLANK)
    lengths = words.lengths
    hashes = words.hashes()
    text_ids = bounds_to_segment_ids(words.bounds)
    is_punct = np.frombuffer(ALPHANUMERIC, np.uint8) == SPACE
    starts_with_punct = is_punct[words.data[words.starts]]
    ends_with_punct = is_punct[words.data[words.ends - 1]]
    is_short = (lengths <= SHORT_WORD_BYTES) & ~starts_with_punct
    word_stats = (
        lengths,
        is_short,
        lengths >= LONG_WORD_BYTES,
        starts_with_punct & ends_with_punct,
        ends_with_punct,
    )

    in_same_text = text_ids[:-2] == text_ids[2:]
    trigrams = mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    totals = [
        *(segment_sums(values, words.bounds) for values in word_stats),
        *_count_repeats(text_ids, hashes, len(texts)),
        *_count_repeats(text_ids[2:][in_same_text], trigrams[in_same_text], len(texts)),
    ]
    return [words.counts, *(total / np.maximum(words.counts, 1) for total in totals)]


def _count_repeats(
    text_ids: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per text, both in total and for the most frequent item, excluding first occurrences."""
    keys = np.sort(
        (text_ids.astype(np.uint64) << HASH_BITS) | (hashes >> (64 - HASH_BITS))
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    run_text_ids = (keys[run_starts] >> HASH_BITS).astype(np.int64)
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return np.bincount(run_text_ids, repeats, num_texts), max_repeats


def _line_features(text: bytes) -> tuple[float, ...]:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    if not lines:
        return (0.0,) * len(LINE_FEATURES)
    distinct, size = set(lines), sum(map(len, lines))
    sentences = sum(line.endswith(SENTENCE_ENDS) for line in lines)
    return (
        size / len(lines),
        1 - len(distinct) / len(lines),
        1 - sum(map(len, distinct)) / size,
        sentences / len(lines),
    )
