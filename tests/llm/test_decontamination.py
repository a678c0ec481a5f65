"""Test suffix-array decontamination against brute-force word comparison."""

from random import Random
from time import process_time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onefold.functions.frames import create_literal_df
from onefold.llm import (
    decontamination,
    drop_contaminated,
    find_contamination,
    queries,
    queries_sql,
)
from onefold.llm.suffix_array import SEPARATOR, SuffixArray
from tests.helpers import assert_equals_sql, row_multiset, executed_plan
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_docs_df, random_text

SYMBOLS = st.lists(st.sampled_from([SEPARATOR, 1, 1, 1, 2, 2]), max_size=40).map(
    lambda symbols: [*symbols, SEPARATOR]
)
TEXTS = st.lists(
    st.lists(st.sampled_from("aaabbc"), max_size=25).map(" ".join),
    min_size=1,
    max_size=4,
)


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS)
def test_suffix_array_finds_all_matches_for_each_query_suffix(symbols, query):
    def get_suffixes(sequence):
        return {
            pos: sequence[pos : sequence.index(SEPARATOR, pos)]
            for pos, symbol in enumerate(sequence)
            if symbol != SEPARATOR
        }

    index = SuffixArray(np.array(symbols))
    suffixes = get_suffixes(symbols)
    assert [suffixes[start] for start in index.starts] == sorted(suffixes.values())
    matches = {
        (pos, start, length)
        for length, *ranges in index.search(np.array(query))
        for pos, low, high in zip(*ranges, strict=True)
        for start in index.starts[low:high]
    }
    assert matches == {
        (pos, start, length)
        for pos, query_suffix in get_suffixes(query).items()
        for start in suffixes
        for length in range(1, len(query_suffix) + 1)
        if suffixes[start][:length] == query_suffix[:length]
    }


def test_multiple_benchmark_blocks_give_same_results_without_corpus_copy_or_shuffle(
    spark, tmp_path, monkeypatch
):
    rng = Random(11)
    benchmark = make_benchmark_df(
        spark, [(item_id, random_text(rng, 12, vocabulary=4)) for item_id in range(8)]
    )
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, random_text(rng, 60, vocabulary=5)) for doc_id in range(50)] * 2,
    ]
    make_docs_df(spark, rows, "items", "digest", "row").write.parquet(
        str(tmp_path / "documents")
    )
    docs = spark.read.parquet(str(tmp_path / "documents"))
    single_block_df = find_contamination(docs, benchmark, window=4)
    monkeypatch.setattr("onefold.llm.decontamination.BENCHMARK_BLOCK_BYTES", 150)
    multi_block_df = find_contamination(docs, benchmark, window=4)

    assert sorted(map(repr, multi_block_df.collect())) == sorted(
        map(repr, single_block_df.collect())
    )
    assert sorted(multi_block_df.inputFiles()) == sorted(docs.inputFiles())
    assert "Exchange" not in executed_plan(
        multi_block_df
    ) and "Join" not in executed_plan(multi_block_df)


def shard_findings(texts, items, window):
    """Return the contamination findings for a single shard, using one block per benchmark item."""
    blocks = [
        decontamination._BenchmarkBlock([(str(item_id), item.encode())])
        for item_id, item in enumerate(items)
    ]
    return list(
        decontamination._TrainingShard(
            [text.encode() for text in texts], window
        ).findings(blocks)
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, st.integers(1, 4))
def test_longest_match_breaks_ties_by_document_then_benchmark_position(
    texts, items, window
):
    for text, (_, spans, item_ids, match) in zip(
        texts, shard_findings(texts, items, window), strict=True
    ):
        *expected, length = brute_force.contamination(
            text, list(enumerate(items)), window
        )
        words = text.split()
        matches = [
            (length, start, str(item_id), item_start)
            for start in range(len(words) - length + 1)
            for item_id, item in enumerate(map(str.split, items))
            for item_start in range(len(item))
            if length >= min(window, len(item))
            and words[start:][:length] == item[item_start:][:length]
        ]
        assert [spans, item_ids, match] == [*expected, min(matches, default=None)]


@pytest.mark.parametrize("vocabulary", [1, 5000])
def test_long_benchmark_item_is_fully_matched_within_time_limit(vocabulary):
    item = random_text(Random(14), 100_000, vocabulary)
    start_time = process_time()
    findings = shard_findings([f"before {item} after"], [f"so {item}"], 13)
    assert findings == [(100_002, [(1, 100_001)], ["0"], (100_000, 1, "0", 1))]
    assert process_time() - start_time < 20


def test_short_match_at_end_of_long_document_is_detected_but_document_is_kept(spark):
    passage = " ".join("abcdefghijklmn")
    benchmark = make_benchmark_df(spark, [(1, f"so {passage}")])
    rows = [(1, f"{LONG_TEXT} {passage}"), (2, passage), (3, passage[4:])]
    docs = make_docs_df(spark, rows, "contaminated")
    matches_df = find_contamination(docs, benchmark).select("doc_id", "longest_match")
    assert dict(matches_df.collect()) == {
        1: (14, 250_000, "1", 1),
        2: (14, 0, "1", 1),
        3: None,
    }
    assert "Exchange" not in executed_plan(matches_df)
    assert row_multiset(drop_contaminated(docs, benchmark)) == row_multiset(
        (*row, "kept", "kept") for row in rows[::2]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result = find_contamination(
        make_docs_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert row_multiset(
        result.select("n_words", "n_hit", "contaminated")
    ) == row_multiset([(2, 0, False)])


def test_sample_corpus(spark, data_dir, duck):
    assert_equals_sql(
        queries.benchmark_overlap(spark, data_dir), duck, queries_sql.BENCHMARK_OVERLAP
    )
