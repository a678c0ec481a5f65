"""Tests for substring deduplication by prefix-doubling suffix sort against a brute-force sliding-window reference."""

from hashlib import sha256
from random import Random

import numpy as np
from onefold.llm import queries, remove_repeated_passages
from onefold.llm.arrays import mix64
from tests.helpers import row_multiset
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, make_docs_df, random_text


def assert_equals_brute_force(result, rows, min_length):
    sorted_rows = sorted(
        set(rows),
        key=lambda row: (
            row[0] is None,
            row[0],
            sha256((row[1] or "").encode()).digest(),
        ),
    )
    expected = dict(
        zip(
            sorted_rows,
            brute_force.repeated_passages(
                [text for _, text in sorted_rows], min_length
            ),
            strict=True,
        )
    )
    result = result.collect()
    assert row_multiset(row[:2] for row in result) == row_multiset(rows)
    assert [
        r.doc_id
        for r in result
        if (list(map(tuple, r.removed_spans)), r.kept_bytes) != expected[r[:2]]
    ] == []


def test_suffix_sort_without_anchors_matches_brute_force(spark):
    rng = Random(9)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(40)
    ]
    result_df = remove_repeated_passages(
        make_docs_df(spark, rows), 11, anchor_shares=(), first_bytes=6
    )
    assert_equals_brute_force(result_df, rows, 11)


def colliding_prefixes():
    """Return two distinct 16-byte ASCII strings that produce the same chained :func:`mix64` hash state."""
    ascii_mask = np.uint64(0x7F7F7F7F7F7F7F7F)
    heads = (
        np.random.default_rng(18).integers(1 << 63, size=5000, dtype=np.uint64)
        & ascii_mask
    )
    tails = mix64(heads) ^ mix64(heads[:1]) ^ heads[-1]
    return [
        (heads[i].tobytes() + tails[i].tobytes()).decode()
        for i in np.flatnonzero(tails & ~ascii_mask == 0)[:2]
    ]


def test_fast_hash_collisions_are_not_treated_as_duplicates(spark):
    # Generate pairs of texts that are one window long and differ only in their first 16 bytes.
    rng = Random(18)
    suffixes = [random_text(rng, 40)[:84] for _ in range(10)]
    rows = list(
        enumerate(
            prefix + suffix for suffix in suffixes for prefix in colliding_prefixes()
        )
    )
    assert_equals_brute_force(
        remove_repeated_passages(make_docs_df(spark, rows)), rows, 100
    )


def test_long_text_matches_brute_force(spark):
    rows = [(1, LONG_TEXT), (2, LONG_TEXT[5000:] + "!")]
    assert_equals_brute_force(
        remove_repeated_passages(make_docs_df(spark, rows), anchor_shares=(0.5,)),
        rows,
        100,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir, documents):
    ids = sorted(documents)
    expected = [
        (
            doc_id,
            size := len(documents[doc_id].encode()),
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, (spans, deduped) in zip(
            ids, brute_force.repeated_passages(map(documents.get, ids)), strict=True
        )
    ]
    assert row_multiset(queries.repeated_passages(spark, data_dir)) == row_multiset(
        expected
    )
