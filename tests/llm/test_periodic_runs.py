"""Test periodic run detection and the underlying suffix trees against brute force on synthetic texts."""

from itertools import product
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onefold.llm import find_periodic_runs
from onefold.llm.arrays import lengths_to_bounds
from onefold.llm.suffix_tree import END, SuffixTrees
from tests.helpers import executed_plan
from tests.llm.brute_force import collapsed_words, periodic_runs
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df


def assert_equals_brute_force(spark, rows, least_words=6, least_repeats=4):
    docs = make_docs_df(spark, rows, "runs", "N_WORDS")
    result = find_periodic_runs(
        docs, least_words=least_words, least_repeats=least_repeats
    ).collect()
    assert [(row.doc_id, row.text, row["odd.name"]) for row in result] == [
        (*row, "kept") for row in rows
    ]
    for row in result:
        words = [word.decode() for word in (row.text or "").encode().split()]
        runs = periodic_runs(words, least_words, least_repeats)
        assert (row.n_words, list(map(tuple, row.runs))) == (len(words), runs)
        assert row.collapsed_text == " ".join(collapsed_words(words, runs))
    return result


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=3))
def test_suffix_trees_rank_suffixes_and_compute_longest_common_prefixes(texts):
    texts = [[*text, END] for text in texts]
    bounds = lengths_to_bounds(list(map(len, texts)))
    trees = SuffixTrees(np.concatenate(texts), bounds)
    for text, start in zip(texts, bounds, strict=False):
        suffixes = [text[pos:] for pos in range(len(text))]
        assert [
            suffixes[pos] for pos in trees.ranks[start : start + len(text)].argsort()
        ] == sorted(suffixes)
        left, right = np.triu_indices(len(text), 1)
        lcp_lengths = [
            len(commonprefix([suffixes[a], suffixes[b]]))
            for a, b in zip(left, right, strict=True)
        ]
        assert trees.common_lengths(start + right, start + left).tolist() == lcp_lengths


def test_all_short_texts_over_two_word_vocabulary(spark):
    texts = [
        " ".join(words)
        for length in range(12)
        for words in product("ab", repeat=length)
    ]
    assert_equals_brute_force(
        spark, list(enumerate(texts)), least_words=2, least_repeats=2
    )


def test_nested_and_overlapping_runs(spark):
    rng = Random(11)

    def make_nested_runs(depth):
        if not depth:
            return rng.choices(["a", "A", "b", "é b"], k=rng.randint(1, 2))
        return [
            word
            for _ in range(rng.randint(1, 2))
            for word in make_nested_runs(depth - 1) * rng.randint(1, 6)
        ]

    rows = [
        (doc_id, rng.choice(" \t\n\x0b\x0c\r").join(make_nested_runs(3)[:400]))
        for doc_id in range(150)
    ]
    result = assert_equals_brute_force(spark, rows)
    assert max(len(row.runs) for row in result) > 10


def test_run_requires_at_least_six_words_and_four_repeats(spark):
    texts = [
        "no " * 5,
        "no " * 6,
        "x " + "tick tock " * 3 + "tick",
        "x " + "tick tock " * 4 + "tick y",
    ]
    result = assert_equals_brute_force(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    assert [list(map(tuple, row.runs)) for row in result[:4]] == [
        [],
        [(0, 6, 1)],
        [],
        [(1, 9, 2)],
    ]
    assert result[3].collapsed_text == "x tick tock y"


def test_long_texts_are_fully_scanned_without_shuffle(spark):
    pattern = " ".join(f"w{i}" for i in range(30_000))
    result = find_periodic_runs(
        make_docs_df(
            spark, [(1, "la " * 200_000), (2, f"start {f'{pattern} ' * 4}end")]
        )
    )
    assert [
        (list(map(tuple, row.runs)), row.collapsed_text) for row in result.collect()
    ] == [
        ([(0, 200_000, 1)], "la"),
        ([(1, 120_000, 30_000)], f"start {pattern} end"),
    ]
    assert "Exchange" not in executed_plan(result)


def test_empty_table_null_text_and_invalid_min_repeats(spark):
    assert find_periodic_runs(make_docs_df(spark, [])).count() == 0
    assert_equals_brute_force(spark, [(1, None)])
    with pytest.raises(ValueError, match="two periods"):
        find_periodic_runs(make_docs_df(spark, []), least_repeats=1)
