"""Test the partition-based Jaccard similarity join against an all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pyarrow as pa
import pytest

from onefold.llm import (
    crowds,
    drop_near_duplicates,
    group_near_duplicates,
    jaccard,
    queries,
    queries_sql,
)
from onefold.llm.segments import allocate
from tests.helpers import assert_equals_sql, row_multiset
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    apply_random_edits,
    random_text,
)


def near_duplicate_corpus():
    """Build near-threshold pairs of varying length, a transitive chain, a loose cluster and short texts sharing a line."""
    rng, texts = Random(12), []
    for n_words in [*range(1, 60), *range(60, 200, 3)]:
        base = random_text(rng, n_words, 10_000)
        prefix = random_text(rng, n_words, 10_000)
        texts += [base, apply_random_edits(rng, base, 1 + n_words // 45)]
        texts += [
            prefix,
            f"{prefix} {random_text(rng, (n_words - 4) // 4 + n_words % 2)}".upper(),
        ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    cluster_base = random_text(rng, 90)
    shared_line = random_text(rng, 16)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(1, 5)) for _ in range(120)
    ]
    texts += [
        f"{random_text(rng, i % 3, 3)} {shared_line} {random_text(rng, i % 5, 3)}"
        for i in range(50)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, 1000), *EDGE_CASE_ROWS, (None, texts[0])]


def test_deduplication_keeps_one_row_per_group_and_all_blank_texts(spark):
    expected = [
        (1, f"{LONG_TEXT} more"),
        *(row for i, row in enumerate(EDGE_CASE_ROWS) if row not in EDGE_CASE_ROWS[:i]),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (2, LONG_TEXT),
        expected[0],
        (None, "Said  twice"),
        *((n, "said twice") for n in range(1000, 1100)),
    ]
    assert row_multiset(
        drop_near_duplicates(make_docs_df(spark, rows, "digest"))
    ) == row_multiset((*row, "kept", "kept") for row in expected)


def test_probe_allocation_prefers_shortest_posting_lists_and_uses_empty_segments_last():
    columns = ["segment", "whole", "key", "wholes", "deletions", "empty"]
    non_empty_rows = [
        (0, True, 10, 900, 0),
        (1, True, 11, 1, 2),
        (1, False, 21, 3, 0),
        (2, True, 12, 2, 500),
    ]
    signatures = [*((*row, False) for row in non_empty_rows), (3, True, 13, 2, 0, True)]
    table = pa.Table.from_pylist(
        [
            dict(zip(columns, row, strict=True), placement=8, depths=3)
            for row in signatures
        ]
    )
    probes = allocate(table)
    assert set(zip(probes["key"], probes["whole"], strict=True)) == {
        (11, False),
        (21, True),
        (12, True),
    }


def test_templated_pages_generate_few_candidate_pairs_without_duplicates(
    spark, monkeypatch
):
    rng, pair_counts = Random(17), Counter()
    template = random_text(rng, 200, 10_000).split()
    rows = []
    for doc_id in range(600):
        slots = rng.sample(range(200), 6)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"x{doc_id}y{pos}" if pos in slots else word
                    for pos, word in enumerate(template)
                ),
            )
        )

    def spy_thinned(*args):
        candidates_df = crowds.thinned(*args)
        blocks = defaultdict(lambda: ([], []))
        for row in candidates_df.collect():
            blocks[row.pivot, row.half][row.is_left].append(row.node)
        pair_counts.update(
            (half, *pair)
            for (_, half), nodes in blocks.items()
            for pair in product(*nodes)
        )
        return candidates_df

    monkeypatch.setattr(jaccard, "thinned", spy_thinned)
    result = group_near_duplicates(make_docs_df(spark, rows)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert row_multiset(result) == row_multiset(
        brute_force.near_duplicates(rows, 80, 5)
    )
    assert max(pair_counts.values()) == 1 and pair_counts.total() < len(rows) ** 2 / 40


def test_empty_table(spark):
    assert group_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_sample_corpus(spark, data_dir, duck):
    assert_equals_sql(
        queries.near_duplicates(spark, data_dir), duck, queries_sql.NEAR_DUPLICATES
    )
