"""Sequence packing for tokenized documents, using first-fit decreasing within random groups."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_binary_array,
    ranges,
)
from onefold.llm.encoder import Encoder
from onefold.llm.tasks import Columns, map_groups, map_texts, text_bytes
from onefold.llm.tokenizer import TOKENIZING_BATCH_BYTES

ID_TYPE = np.dtype("<u4")
SEQUENCE_BITS = 32
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
ROW_OVERHEAD_BYTES = 32


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    *,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``sequence_length`` tokens, returning one row per document piece.

    Each ``text`` is tokenized and terminated with ``end_id``. A document is split only if it exceeds the sequence
    length, into full-length pieces and a remainder. A single shuffle hash-partitions the pieces into groups of about
    ``group_bytes`` of text, and each group is packed independently. Larger groups need less padding.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``token_ids`` (unsigned 32-bit, little-endian),
    ``sequence_id`` and ``offset``; other input columns are ignored. A null or empty text encodes to just ``end_id``.
    Every row is packed, including duplicates and rows with a null ``doc_id``. Pieces of equal length are ordered by
    ``doc_id``.
    Empty input returns no rows. Each text is tokenized in full and must fit in a task's memory.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path, end_id))
    pieces = map_texts(
        texts,
        lambda batch: _split_into_pieces(batch, encoder.value, sequence_length),
        f"{PIECE_SCHEMA}, copy bigint",
        TOKENIZING_BATCH_BYTES,
    )
    piece_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "token_ids", "copy")
    return map_groups(
        pieces.withColumn(
            "group", F.pmod(piece_hash, F.lit(total_bytes // group_bytes + 1))
        ),
        ["group"],
        partial(
            _pack_group, capacity=sequence_length, shuffled_type=encoder.value.id_type
        ),
        f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint",
    )


def padded_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per sequence.

    Returns ``sequence_id``, the padded ``token_ids``, ``n_tokens`` before padding, and the ``offsets`` of its pieces.
    """
    token_ids = F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)")
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.rpad(token_ids, sequence_length * ID_TYPE.itemsize, padding).alias(
            "token_ids"
        ),
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item, in order, to the first bin with enough free space and return its ``(bin, offset)``.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    assignments = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        assignments.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return assignments


def _split_into_pieces(
    docs: pa.RecordBatch, encoder: Encoder, capacity: int
) -> Columns:
    texts = docs["text"].to_pylist()
    ids, doc_tokens = encoder.encode(texts)
    piece_counts = -(-doc_tokens // capacity)
    doc_index = np.repeat(np.arange(len(texts)), piece_counts)
    start = capacity * ranges(0, piece_counts)
    length = np.minimum(doc_tokens[doc_index] - start, capacity)
    return {
        "doc_id": docs["doc_id"].take(doc_index),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_index],
        "token_ids": binary_array(ids, lengths_to_bounds(length)),
        "copy": _number_duplicates(docs["doc_id"].to_pylist(), texts)[doc_index],
    }


def _number_duplicates(doc_ids: list[int | None], texts: list[bytes]) -> np.ndarray:
    """Number each row's occurrences in the batch from 0, as a salt that keeps duplicates from skewing one group."""
    seen: Counter[tuple] = Counter()
    occurrences = []
    for row in zip(doc_ids, texts, strict=True):
        occurrences.append(seen[row])
        seen[row] += 1
    return np.array(occurrences)


def _pack_group(pieces: pa.Table, capacity: int, shuffled_type: np.dtype) -> Columns:
    tiebreakers = [
        (column, "ascending")
        for column in ("doc_id", "start", "token_ids", "doc_tokens")
    ]
    pieces = pieces.sort_by([("length", "descending"), *tiebreakers])
    lengths = pieces["length"].to_pylist()
    bins, offsets = np.array(first_fit(lengths, capacity)).T
    ids = (
        flatten_binary_array(pieces["token_ids"].combine_chunks())[0]
        .view(shuffled_type)
        .astype(ID_TYPE)
    )
    return {
        **{
            column: pieces[column]
            for column in ("doc_id", "start", "length", "doc_tokens")
        },
        "token_ids": binary_array(ids, lengths_to_bounds(lengths)),
        "sequence_id": (pieces["group"][0].as_py() << SEQUENCE_BITS) + bins,
        "offset": offsets,
    }
