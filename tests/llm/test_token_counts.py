"""Tests that token counts match the tokenizers library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onefold.llm import count_tokens, queries
from onefold.llm.encoder import Encoder
from onefold.llm.token_counts import TokenCounter, count_merges
from tests.helpers import row_multiset, executed_plan
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_docs_df

FRAGMENTS = [
    *" \n\t\r\x85\xa0 　\x1c\x00.,'<1aé中😀",
    "  ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "ab" * 20,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def counter_and_encoder():
    return TokenCounter(), Encoder(None, end_id=0)


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_chunked_tokenization_matches_library(counter_and_encoder, library_ids, texts):
    counter, encoder = counter_and_encoder
    expected_ids = list(map(library_ids, texts))
    utf8_texts = [text.encode() for text in texts]
    assert counter.count(utf8_texts) == list(map(len, expected_ids))
    assert encoder.encode(utf8_texts)[0].tolist() == [
        token for ids in expected_ids for token in (*ids, 0)
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, library_ids):
    rows = [*EDGE_CASE_ROWS, (1, LONG_TEXT), (2, "ab" * 50_000)]
    counts_df = count_tokens(make_docs_df(spark, rows, "N_Tokens"))
    assert counts_df.columns == ["doc_id", "text", "odd.name", "n_tokens", "n_bytes"]
    assert row_multiset(counts_df) == row_multiset(
        (i, t, "kept", len(library_ids(t)), len((t or "").encode())) for i, t in rows
    )
    assert "Exchange" not in executed_plan(counts_df.select("n_tokens"))
    assert count_tokens(make_docs_df(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_corpus_counts_match_library(spark, data_dir, documents, library_ids):
    expected = [
        (i, len(text.encode()), len(library_ids(text))) for i, text in documents.items()
    ]
    assert row_multiset(queries.token_counts(spark, data_dir)) == row_multiset(
        (*row, row[2] > 512) for row in expected
    )
