"""Tests that shards are contiguous, balanced by byte size, and numbered without gaps."""

import zlib
from collections import Counter

import pytest

from onefold.llm import assign_shards, queries
from tests.helpers import row_multiset
from tests.llm.corpus import LONG_TEXT, make_docs_df


def assert_balanced_shards(rows, num_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    total_size = sum(row.size for row in rows)
    offset = 0
    row_counts = Counter()
    for row in rows:
        assert (row.shard, row.slot) == (
            (2 * offset + row.size) * num_shards // (2 * total_size),
            row_counts[row.shard],
        )
        offset += row.size
        row_counts[row.shard] += 1


def test_oversized_document_leaves_empty_shards(spark):
    sharded_df = assign_shards(
        make_docs_df(spark, [(1, "a"), (2, LONG_TEXT), (3, "b")]), 5
    )
    assert row_multiset(sharded_df.select("doc_id", "shard", "slot")) == row_multiset(
        [(1, 0, 0), (2, 2, 0), (3, 4, 0)]
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_docs_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_docs_df(spark, []), 0)


def test_sample_corpus_shards_are_balanced(spark, data_dir, documents):
    rows = queries.balanced_shards(spark, data_dir).collect()
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for i, text in documents.items()
    ]
    assert row_multiset(row[:4] for row in rows) == row_multiset(expected)
    assert_balanced_shards(rows, 16)
