"""Vectorized BPE merging for large batches of short words, for vocabularies with an end-of-word suffix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from onefold.llm.arrays import lengths_to_bounds, flatten_binary_array
from onefold.llm.tokenizer import BYTE_SYMBOLS

NO_MERGE = np.uint32(2**32 - 1)


class WordMerges:
    """Merge tables for the byte-level BPE ``model`` in a ``tokenizers`` file."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        keep = ~pairs.duplicated("last")
        self._pairs = pairs[keep]
        self._results = np.array([vocab["".join(pair)] for pair in merges], np.int32)[
            keep
        ]
        self._byte_ids = np.array(
            [vocab[symbol] for symbol in get_initial_symbols(model)], np.int32
        )
        self._byte_ranks = self._ranks(self._byte_ids[:, None], self._byte_ids)

    def apply(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word offsets. All words must be non-empty.

        Words with the same symbol count are processed as one matrix. Each row merges its highest-priority pair, ranks
        the two new adjacent pairs, and moves to the next, narrower matrix.
        """
        data, bounds = flatten_binary_array(words)
        lengths = np.diff(bounds)
        ids = np.full(len(data), -1, np.int32)
        max_len = lengths.max(initial=0)
        id_counts = np.zeros(len(words), np.int64)
        word_idx, symbols, ranks = (
            id_counts[:0],
            np.zeros((0, max_len), np.int32),
            np.zeros((0, max_len), np.uint32),
        )
        for width in range(max_len, 0, -1):
            columns = np.arange(width)
            new_word_idx = np.flatnonzero(lengths == width)
            codes = data[bounds[new_word_idx, None] + columns] + 256 * (
                columns == width - 1
            )
            new_ranks = np.full(codes.shape, NO_MERGE)
            new_ranks[:, :-1] = self._byte_ranks[codes[:, :-1], codes[:, 1:]]
            word_idx, ranks = np.concatenate([word_idx, new_word_idx]), np.vstack(
                [ranks, new_ranks]
            )
            symbols = np.vstack([symbols, self._byte_ids[codes]])

            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done, active = np.flatnonzero(best_ranks == NO_MERGE), np.flatnonzero(
                best_ranks != NO_MERGE
            )
            ids[bounds[word_idx[done], None] + columns], id_counts[word_idx[done]] = (
                symbols[done],
                width,
            )

            word_idx, merge_pos, keep = (
                word_idx[active],
                merge_pos[active],
                np.ones(symbols.shape, bool),
            )
            symbols[active, merge_pos] = self._results[best_ranks[active]]
            keep[done] = keep[active, merge_pos + 1] = False
            symbols, ranks = (
                matrix[keep].reshape(len(active), width - 1)
                for matrix in (symbols, ranks)
            )
            ranks[:, -1:] = NO_MERGE
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                flat_idx = rows * (width - 1) + pair_pos[rows]
                ranks.put(
                    flat_idx,
                    self._ranks(symbols.take(flat_idx), symbols.take(flat_idx + 1)),
                )
        return ids[ids >= 0], lengths_to_bounds(id_counts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )


def get_initial_symbols(model: dict) -> list[str]:
    """Return the unmerged symbol for each byte: all word-internal forms, followed by all end-of-word forms."""
    return [
        symbol + suffix
        for suffix in ("", model.get("end_of_word_suffix") or "")
        for symbol in BYTE_SYMBOLS
    ]
