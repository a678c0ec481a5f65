"""Test seed-based fuzzy license matching against brute-force edit distance over all word n-grams."""

from random import Random

import pytest

from onefold.llm import Phrase, queries, scan_licenses
from onefold.llm.licenses import PHRASES
from tests.helpers import row_multiset
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_docs_df

BASE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def misspelt(rng, phrase):
    """Corrupt the phrase with random character edits, exceeding its edit limit by at most one."""
    chars = list(phrase.words)
    for _ in range(rng.randrange(phrase.edits + 2)):
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randrange(2)] = rng.choice(["", " ", "e", "é", "S"])
    return "".join(chars)


def test_misspelt_notices_and_edge_cases_match_brute_force(spark):
    rng = Random(11)
    texts = [
        " or ".join(misspelt(rng, phrase) for phrase in rng.choices(PHRASES, k=2))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = scan_licenses(make_docs_df(spark, rows, "notices", "n_words")).collect()
    assert row_multiset(row[:2] for row in result) == row_multiset(rows)
    for row in result:
        assert [
            (n.word, n.phrase, n.edits) for n in row.notices
        ] == brute_force.notices(row.text, PHRASES)
        assert row.n_words == len(brute_force.split_words(row.text))


def test_spans_use_code_point_offsets_and_word_boundaries_in_long_text(spark):
    # The misspelling is intentional.
    text = f"😀 Submit license forms. {LONG_TEXT} (MIT\n  License) or Apache-Lisence."
    (row,) = scan_licenses(make_docs_df(spark, [(1, text)])).collect()
    matches = [
        (notice.label, text[notice.start : notice.end], notice.similarity)
        for notice in row.notices
    ]
    assert matches == [
        ("mit", "MIT\n  License", 1),
        ("apache", "Apache-Lisence", 1 - 2 / 14),
    ]


def test_ignores_common_words_similar_to_short_license_names(spark):
    texts = [
        "a 64 bit license key",
        "a bad license plate",
        "the cache license server",
        "mitt license",
        "MIT licence",
    ]
    result = (
        scan_licenses(make_docs_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [[notice.label for notice in row.notices] for row in result] == [
        [],
        [],
        [],
        [],
        ["mit"],
    ]


def test_empty_table_and_invalid_phrases(spark):
    assert scan_licenses(make_docs_df(spark, [])).collect() == []
    for words, edits in (("MIT", 0), ("a  b", 0), ("", 0), ("mit", 3)):
        with pytest.raises(ValueError):
            Phrase("label", words, edits)


def test_sample_corpus(spark, data_dir, documents):
    rows = queries.license_notices(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        words = brute_force.split_words(documents[row.doc_id])
        ngrams = [
            (pos, " ".join(words[pos : pos + size]))
            for size in (2, 3)
            for pos in range(len(words) - size + 1)
        ]
        matches = {
            pos: BASE_LABELS[ngram] for pos, ngram in ngrams if ngram in BASE_LABELS
        }
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and bool(
            row.labels
        ) == (0 < row.score <= 1)
