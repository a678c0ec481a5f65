"""Batch-encode texts into token ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from onefold.llm.arrays import (
    lengths_to_bounds,
    flatten_binary_array,
    ranges,
    segment_sums,
)
from onefold.llm.tokenizer import BYTE_SYMBOLS, Vocabulary

SHORT_WORD_BYTES = 32


class Encoder(Vocabulary):
    """BPE encoder that produces the same ids as the ``tokenizers`` library, in the smallest dtype that fits.

    Most distinct chunks are short, plain words. These use vectorized BPE merges, which are several times
    faster than the library. All other chunks fall back to the library.
    """

    def __init__(self, path: str | None, end_id: int) -> None:
        super().__init__(path)
        self.end_id = end_id
        self.id_type = np.min_scalar_type(max(self.greatest_id, end_id))

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the id count per text."""
        chunks = self.chunks(texts)
        is_short = chunks.is_word & (
            pc.binary_length(chunks.distinct).to_numpy() <= SHORT_WORD_BYTES
        )
        encodings = self._merged(chunks.distinct.filter(is_short)), self._by_library(
            chunks.distinct.filter(~is_short)
        )
        ids, token_counts = map(np.concatenate, zip(*encodings, strict=True))
        chunk_indices = (
            np.where(
                is_short, np.cumsum(is_short), is_short.sum() + np.cumsum(~is_short)
            )
            - 1
        )[chunks.numbers]
        tokens_per_text = segment_sums(token_counts[chunk_indices], chunks.bounds)
        ordered_ids = ids[
            ranges(
                lengths_to_bounds(token_counts)[chunk_indices],
                token_counts[chunk_indices],
            )
        ]
        return (
            np.insert(ordered_ids, np.cumsum(tokens_per_text), self.end_id),
            tokens_per_text + 1,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_library(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = [chunk.decode(errors="replace") for chunk in chunks.to_numpy(False)]
        encoding = self._library.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(chunks)
        )
        return np.array(encoding.ids, self.id_type), token_counts

    @cached_property
    def _tables(self) -> tuple[np.ndarray, pd.Index, np.ndarray]:
        """BPE lookup tables: the token id per byte, the merge pairs in rank order, and the merged id per pair."""
        ids, merges = self.model()
        pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], dtype=np.int64
        )
        merged_ids = np.array([ids[left + right] for left, right in merges], np.int64)
        is_last = ~pairs.duplicated("last")
        return (
            np.array([ids[symbol] for symbol in BYTE_SYMBOLS]),
            pairs[is_last],
            merged_ids[is_last],
        )

    def _merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run BPE on words batched by symbol count. Each word merges its top-ranked pair and moves to the next batch."""
        byte_ids, pairs, merged_ids = self._tables
        data, bounds = flatten_binary_array(words)
        lengths = np.diff(bounds)
        ids = np.zeros((len(words), SHORT_WORD_BYTES), self.id_type)
        token_counts = np.zeros(len(words), np.int64)
        word_indices = symbols = np.zeros(0, np.int64)
        for width in range(lengths.max(initial=0), 0, -1):
            columns = np.arange(width)
            new_indices = np.flatnonzero(lengths == width)
            word_indices = np.concatenate([word_indices, new_indices])
            symbols = np.vstack(
                [
                    symbols.reshape(-1, width),
                    byte_ids[data[bounds[new_indices, None] + columns]],
                ]
            )
            ranks = np.full(symbols.shape, -1)
            pair_keys = symbols[:, :-1] << 32 | symbols[:, 1:]
            ranks[:, :-1] = pairs.get_indexer(pair_keys.ravel()).reshape(
                pair_keys.shape
            )
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            done = np.flatnonzero(best_rank < 0)
            active = np.flatnonzero(best_rank >= 0)
            ids[word_indices[done], :width], token_counts[word_indices[done]] = (
                symbols[done],
                width,
            )
            symbols[active, merge_pos[active]] = merged_ids[best_rank[active]]
            word_indices = word_indices[active]
            symbols = symbols[active][columns != merge_pos[active, None] + 1]
        return ids[np.arange(SHORT_WORD_BYTES) < token_counts[:, None]], token_counts
