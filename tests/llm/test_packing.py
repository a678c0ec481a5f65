"""Test that sequence packing preserves every document's tokens and fills sequences efficiently."""

import zlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from onefold.llm import pack_documents, padded_sequences, queries
from onefold.llm.packing import SEQUENCE_BITS, first_fit
from tests.helpers import row_multiset
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_docs_df, random_text


def expected_chunks(rows, tokenize, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*tokenize(text), 0], "<u4")
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes()


def sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@given(st.lists(st.integers(1, 10)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 10) == expected


def test_edge_case_rows_round_trip(spark, library_ids):
    rng = Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        (0, LONG_TEXT),
        *((doc_id, random_text(rng, rng.randrange(90))) for doc_id in range(1, 200)),
    ]
    packed_df = pack_documents(
        make_docs_df(spark, rows, "start", "group", "offset"), 128, group_bytes=200_000
    ).cache()
    chunks = packed_df.collect()
    assert row_multiset(chunk[:5] for chunk in chunks) == row_multiset(
        expected_chunks(rows, library_ids, 128)
    )
    assert max(sequence_lengths(chunks)) <= 128

    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    unpadded = {
        key: b"".join(c.token_ids for c in group)
        for key, group in groupby(sorted_chunks, lambda c: c.sequence_id)
    }
    padded = {
        row.sequence_id: row.token_ids
        for row in padded_sequences(packed_df, 128, pad_id=7).collect()
    }
    assert padded == {
        key: (ids + b"\x07\x00\x00\x00" * 128)[: 4 * 128]
        for key, ids in unpadded.items()
    }
    packed_df.unpersist()


def test_duplicate_rows_are_distributed_across_groups(spark):
    chunks = pack_documents(
        make_docs_df(spark, [(1, "again")] * 1000), group_bytes=4000
    ).collect()
    assert len(chunks) == 1000
    assert (
        max(Counter(chunk.sequence_id >> SEQUENCE_BITS for chunk in chunks).values())
        < 200
    )


def test_empty_table(spark):
    assert pack_documents(make_docs_df(spark, [])).collect() == []


def test_sample_corpus(spark, data_dir, documents, library_ids):
    chunks = queries.packed_pieces(spark, data_dir).collect()
    expected = expected_chunks(documents.items(), library_ids, 1024)
    assert row_multiset(chunk[:5] for chunk in chunks) == row_multiset(
        (*row[:3], zlib.crc32(row[4]), row[3]) for row in expected
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.98 * 1024
