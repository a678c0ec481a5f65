"""Detect benchmark contamination in training documents using suffix array search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from urllib.parse import unquote

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.arrays import merged, bounds_to_segment_ids, ranges
from onefold.llm.rows import unwrap_rows, wrap_rows
from onefold.llm.scratch import ScratchSpace
from onefold.llm.suffix_array import SEPARATOR, MatchExtender, SuffixArray
from onefold.llm.tasks import Rows, annotate, text_bytes
from onefold.llm.words import ALPHANUMERIC, TokenizedTexts
from onefold.sources.files import arrow_file_system

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20
ITEM_OVERHEAD_BYTES = 32
ITEMS_PER_READ = 256
FINDINGS_SCHEMA = """n_words bigint, hit_spans array<struct<start: bigint, end: bigint>>, items array<string>,
    longest_match struct<length: bigint, start: bigint, item_id: string, item_start: bigint>"""

BenchmarkItem = tuple[str | None, bytes]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, least_percent: int = 5
) -> DataFrame:
    """Annotate documents with exact matches between their full ``text`` and benchmark items (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A match qualifies if it spans
    at least ``window`` words or an entire shorter item. Each task builds a suffix array for one shard of documents
    at a time, binary-searches it for every suffix of every item, and extends qualifying matches to their full length.
    The corpus is scanned once and is never shuffled or written. A benchmark of up to ``BENCHMARK_BLOCK_BYTES`` is
    broadcast. A larger one is written to the shared scratch directory, which must be readable by Arrow, and is
    streamed against each shard's suffix array in blocks of that size.

    Adds the following columns, replacing any with the same names. Positions are zero-based word offsets.

    - ``n_words``, ``hit_spans`` and ``n_hit``: the word count, the matched spans and the number of words in them.
    - ``items``: the distinct ids of the matching items, as sorted strings.
    - ``longest_match``: its length and its start in the document and in the item, or null. Ties go to the first match.
    - ``contaminated``: whether there is a match and at least ``least_percent`` percent of the words are matched.

    Null or empty text in either input has no words and never matches. Items with a null id can match but are
    omitted from ``items``. Duplicate documents get identical results, and benchmark items are deduplicated.
    Empty input returns no rows. Long texts are not split, so each must fit in a task's memory.
    """
    if window < 1:
        raise ValueError("window must be positive")
    read_blocks = _make_benchmark_block_reader(benchmark)
    findings_df = annotate(
        docs,
        lambda texts: _TrainingShard(texts, window).findings(read_blocks()),
        FINDINGS_SCHEMA,
        batch_bytes=SHARD_BYTES,
    )
    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    is_contaminated = F.expr(f"n_hit > 0 AND 100 * n_hit >= {least_percent} * n_words")
    return findings_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, least_percent: int = 5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    wrapped_df = wrap_rows(docs, text=F.col("text"))
    findings_df = find_contamination(
        wrapped_df, benchmark, window=window, least_percent=least_percent
    )
    return unwrap_rows(findings_df.filter("NOT contaminated"))


def _make_benchmark_block_reader(
    benchmark: DataFrame,
) -> Callable[[], Iterable[_BenchmarkBlock]]:
    """Return a callable that lets tasks iterate over the sorted, deduplicated items one block at a time."""
    spark = benchmark.sparkSession
    items_df = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    total_bytes = F.sum(
        F.expr(
            f"coalesce(octet_length(item_id), 0) + octet_length(text) + {ITEM_OVERHEAD_BYTES}"
        )
    )
    sorted_df = items_df.distinct().orderBy("item_id", "text")
    if (items_df.agg(total_bytes).first()[0] or 0) <= BENCHMARK_BLOCK_BYTES:
        broadcast_blocks = spark.sparkContext.broadcast(
            list(_iter_blocks(sorted_df.collect()))
        )
        return lambda: broadcast_blocks.value
    files = sorted(
        map(unquote, ScratchSpace(spark).keep(sorted_df, "benchmark").inputFiles())
    )
    return lambda: _iter_blocks(_read_items(files))


def _read_items(files: Sequence[str]) -> Iterator[BenchmarkItem]:
    for file_system, path in map(arrow_file_system, files):
        with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
            for batch in parquet_file.iter_batches(ITEMS_PER_READ, use_threads=False):
                yield from zip(
                    batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True
                )


def _iter_blocks(items: Iterable[BenchmarkItem]) -> Iterator[_BenchmarkBlock]:
    """Runs of items that are over ``BENCHMARK_BLOCK_BYTES`` by at most their last one."""
    block, block_bytes = [], 0
    for item_id, text in items:
        block.append((item_id, bytes(text)))
        block_bytes += len(item_id or "") + len(text) + ITEM_OVERHEAD_BYTES
        if block_bytes >= BENCHMARK_BLOCK_BYTES:
            yield _BenchmarkBlock(block)
            block, block_bytes = [], 0
    if block:
        yield _BenchmarkBlock(block)


class _EncodedTexts:
    """Dictionary-encoded texts: ``symbols`` holds 1-based ``vocabulary`` indices, with a separator after each text."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.counts = words.counts
        self.symbols = np.insert(
            encoded.indices.to_numpy() + 1, words.bounds[1:], SEPARATOR
        )
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.text_of = bounds_to_segment_ids(self.bounds)


class _BenchmarkBlock(_EncodedTexts):
    """A batch of encoded benchmark items and their ids."""

    def __init__(self, items: Sequence[BenchmarkItem]) -> None:
        self.item_ids, texts = zip(*items, strict=True)
        super().__init__(texts)


class _TrainingShard(_EncodedTexts):
    """A shard of training texts indexed by a suffix array."""

    def __init__(self, texts: Sequence[bytes], window: int) -> None:
        super().__init__(texts)
        self._window, self._index = window, SuffixArray(self.symbols, window)

    def findings(self, blocks: Iterable[_BenchmarkBlock]) -> Rows:
        """Return one ``FINDINGS_SCHEMA`` row per text, merging matches across all benchmark blocks."""
        spans = defaultdict(list)
        items_by_text = defaultdict(set)
        best_matches = {}
        for block in blocks:
            for text_idx, lengths, item_ids, match in self._search(block):
                starts = np.flatnonzero(lengths)
                intervals = np.vstack(
                    [np.c_[starts, starts + lengths[starts]], *spans[text_idx]]
                )
                spans[text_idx] = list(zip(*merged(*intervals.T), strict=True))
                items_by_text[text_idx] |= item_ids - {None}
                best_matches[text_idx] = max(
                    best_matches.get(text_idx, match),
                    match,
                    key=lambda m: (m[0], -m[1]),
                )
        return (
            (n_words, spans[i], sorted(items_by_text[i]), best_matches.get(i))
            for i, n_words in enumerate(self.counts)
        )

    def _search(
        self, block: _BenchmarkBlock
    ) -> Iterator[tuple[int, np.ndarray, set, tuple]]:
        """Yield (text index, maximum match length per word offset, item ids, longest match) for each matching text."""
        shard_symbols = (
            pc.index_in(block.vocabulary, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        query = np.append(SEPARATOR, shard_symbols)[block.symbols]
        match_lengths, query_offsets, items_by_text, query_starts = self._windows(
            block, query
        )
        if len(query_starts):
            starts = np.flatnonzero(match_lengths == self._window)
            extender = MatchExtender(
                self.symbols, starts, query, query_starts, self._window
            )
            match_lengths[starts] = extender.lengths
        for text_idx, item_ids in items_by_text.items():
            lengths = match_lengths[self.bounds[text_idx] : self.bounds[text_idx + 1]]
            start = lengths.argmax()
            length = lengths[start]
            offset = self.bounds[text_idx] + start
            query_offset = (
                extender.first_source(offset, length)
                if length > self._window
                else query_offsets[offset]
            )
            item_idx = block.text_of[query_offset]
            yield text_idx, lengths, item_ids, (
                length,
                start,
                block.item_ids[item_idx],
                query_offset - block.bounds[item_idx],
            )

    def _windows(
        self, block: _BenchmarkBlock, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, dict[int, set], np.ndarray]:
        """Find qualifying matches, with lengths capped at the window size.

        Returns the length and query offset of the longest match starting at each word, the matching item ids per
        text, and the query suffixes that match a full window.
        """
        index = self._index
        min_lengths = np.minimum(block.counts, self._window)
        match_lengths, query_offsets = np.zeros((2, len(self.symbols)), np.int64)
        items_by_text = defaultdict(set)
        suffixes = query[:0]
        for length, suffixes, low, high in islice(index.search(query), self._window):
            item_indices = block.text_of[suffixes]
            qualifying = np.flatnonzero(min_lengths[item_indices] == length)
            distinct = qualifying[np.unique(low[qualifying], return_index=True)[1]]
            occurrences = (high - low)[distinct]
            starts = index.starts[ranges(low[distinct], occurrences)]
            match_lengths[starts], query_offsets[starts] = length, np.repeat(
                suffixes[distinct], occurrences
            )
            for item_idx, start, stop in set(
                map(tuple, np.c_[item_indices, low, high][qualifying].tolist())
            ):
                for text_idx in set(self.text_of[index.starts[start:stop]].tolist()):
                    items_by_text[text_idx].add(block.item_ids[item_idx])
        return match_lengths, query_offsets, items_by_text, suffixes
