"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without looking up token ids."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise, repeat

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from onefold.llm.arrays import segment_sums
from onefold.llm.tasks import annotate
from onefold.llm.tokenizer import BYTE_SYMBOLS, TOKENIZING_BATCH_BYTES, Vocabulary

CHUNK_CACHE_SIZE = 690_000
MAX_CACHED_CHUNK_BYTES = 32
PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for each ``text``, without a shuffle.

    Counts match the ``tokenizers`` library with no BOS or EOS tokens added. A special token inside a text counts as
    one token, and a null or empty text has a count of 0. Every row is counted, including duplicates. Other columns are
    preserved unless their names conflict with the output columns.
    Empty input returns no rows. Texts are never split, so each must fit in a task's memory.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_path))
    return annotate(
        docs,
        lambda texts: zip(map(len, texts), counter.value.count(texts), strict=True),
        "n_bytes bigint, n_tokens bigint",
        batch_bytes=TOKENIZING_BATCH_BYTES,
    )


class TokenCounter(Vocabulary):
    """Counts tokens using only the BPE merge ranks. Each worker keeps a bounded cache of per-chunk counts."""

    def __init__(self, path: str | None = None) -> None:
        super().__init__(path)
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._remembered: dict[bytes, int] = {}

    def count(self, texts: Sequence[bytes]) -> list[int]:
        chunks = self.chunks(texts)
        cache = self._remembered
        distinct = chunks.distinct.to_numpy(False)
        counts = np.fromiter(
            map(cache.get, distinct, repeat(0)), np.int64, len(distinct)
        )
        uncached = counts == 0
        for mask, count_fn in (
            (uncached & chunks.is_word, self._count_word),
            (uncached & ~chunks.is_word, self._count_chunk),
        ):
            counts[mask] = list(map(count_fn, distinct[mask]))
        if len(cache) + uncached.sum() > CHUNK_CACHE_SIZE:
            cache.clear()
            uncached[:] = True
        uncached &= (
            pc.binary_length(chunks.distinct).to_numpy() <= MAX_CACHED_CHUNK_BYTES
        )
        cache.update(zip(distinct[uncached], counts[uncached].tolist(), strict=True))
        return segment_sums(counts[chunks.numbers], chunks.bounds).tolist()

    @cached_property
    def _ranks(self) -> dict[tuple[str, ...], int]:
        return {pair: rank for rank, pair in enumerate(self.model()[1])}

    def _count_word(self, word: bytes) -> int:
        return len(word) - count_merges(
            word.decode("latin-1").translate(BYTE_SYMBOLS), self._ranks
        )

    def _count_chunk(self, chunk: bytes) -> int:
        parts = self._added.split(chunk.decode(errors="replace"))
        words = [
            word for part in parts for word, _ in PRE_TOKENIZER.pre_tokenize_str(part)
        ]
        return (
            len(parts)
            - 1
            + sum(len(word) - count_merges(word, self._ranks) for word in words)
        )


def count_merges(word: str, ranks: Mapping[tuple[str, ...], int]) -> int:
    """Count the BPE merges in a word, always merging the lowest-ranked adjacent pair (the leftmost on ties).

    Each character starts as its own symbol. The heap uses lazy deletion: an entry is skipped as stale if its rank no
    longer matches the pair at its position. The last symbol is a sentinel that never merges.
    """
    get_rank = ranks.get
    symbols: list[str | None] = [*word, None]
    prev_index = list(range(-1, len(word)))
    next_index = list(range(1, len(word) + 1))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merges += 1
        symbols[left] = merged_symbol = symbols[left] + symbols[right]
        symbols[right] = None
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if (rank := get_rank((symbols[predecessor], merged_symbol))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged_symbol, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return merges
