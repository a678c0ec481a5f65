"""Test identifier detection against reference regexes, and term redaction based on disclosure risk.

All addresses, numbers, names and conditions in these tests are synthetic.
"""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onefold.llm import queries, sanitize
from onefold.llm.identifiers import (
    IDENTIFIER_DETECTORS,
    Span,
    normalize_entity,
    find_entities,
)
from onefold.llm.scratch import ScratchSpace
from tests.helpers import row_multiset, executed_plan
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df

FRAGMENTS = [
    *"a_@.+- ()é0",
    "@b.c",
    ".255",
    ".256",
    "1.2.3.4",
    "+1 (555) 010",
    "-0199",
    "4111 1111 1111 1111",
    "0" * 7,
]


def disclosing_spans(texts, strictness=1.1):
    """For each text, yield the spans of words with high pointwise mutual information with one of its identifiers."""
    terms = [
        {
            form
            for word in brute_force.split_words(text)
            for form in (word, word[:3] + "*")
        }
        for text in texts
    ]
    entity_spans = list(map(brute_force.identifiers, texts))
    doc_freq = Counter(term for doc_terms in terms for term in doc_terms)
    docs_by_entity = defaultdict(set)
    for doc_id, spans in enumerate(entity_spans):
        for span in spans:
            docs_by_entity[normalize_entity(texts[doc_id], Span(*span))].add(doc_id)
    risky_terms = defaultdict(set)
    for doc_ids in docs_by_entity.values():
        information, joint_freq = log(len(texts) / len(doc_ids)), Counter(
            term for i in doc_ids for term in terms[i]
        )
        disclosing_terms = {
            t
            for t in joint_freq
            if log(joint_freq[t] / doc_freq[t]) + information
            >= information / strictness
        }
        for doc_id in doc_ids:
            risky_terms[doc_id] |= disclosing_terms
    for doc_id, text in enumerate(texts):
        redacted = {
            pos for _, start, end in entity_spans[doc_id] for pos in range(start, end)
        }
        words = re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            brute_force.ascii_lower(text) if redacted else "",
        )
        flagged = [
            word.span()
            for word in words
            if {word[0], word[0][:3] + "*"} & risky_terms[doc_id]
        ]
        yield [
            ("term", *span) for span in flagged if not redacted.issuperset(range(*span))
        ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifier_detection_matches_reference_regexes(text):
    assert find_entities(text, IDENTIFIER_DETECTORS) == brute_force.identifiers(text)


def test_long_words_and_numbers_are_scanned_in_linear_time():
    text = f"@ {'a' * 300_000} {'1' * 300_000} 1.2.3.{'0' * 9000}4 +{'1 ' * 100_000}"
    assert [span.kind for span in find_entities(text, IDENTIFIER_DETECTORS)] == ["ip"]


def assert_terms_equal_brute_force(spark, texts, strictness=1.1):
    result = sanitize(
        make_docs_df(spark, enumerate(texts)), strictness=strictness
    ).collect()
    term_spans = {
        row.doc_id: [tuple(span) for span in row.spans if span.kind == "term"]
        for row in result
    }
    assert any(term_spans.values()) and term_spans == dict(
        enumerate(disclosing_spans(texts, strictness))
    )


@pytest.fixture
def sizes(monkeypatch):
    """Record the row count of each intermediate table."""
    row_counts = []
    original_table = ScratchSpace.table

    def spy_table(*args):
        df = original_table(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(ScratchSpace, "table", spy_table)
    return row_counts


def test_email_directory_avoids_identifier_term_row_explosion(spark, sizes):
    emails = [f"name{i}@mail.example" for i in range(400)]
    assert_terms_equal_brute_force(
        spark, [" ".join(["staff", *emails]), *(f"ask {email}" for email in emails)]
    )
    assert max(sizes) < 10 * len(emails)


def make_people_list_texts(n_people):
    """Build two texts listing the same people, plus one text per person."""
    entries = [f"person{i} name{i}@mail.example" for i in range(n_people)]
    return [
        *(" ".join(["ward", title, *entries]) for title in ("staff", "rota")),
        *(f"ask {entry}" for entry in entries),
    ]


def test_duplicate_email_lists_match_brute_force(spark):
    assert_terms_equal_brute_force(spark, make_people_list_texts(200), 1.2)


def test_long_duplicate_email_lists_scale_linearly(spark, sizes):
    result = sanitize(make_docs_df(spark, enumerate(make_people_list_texts(10_000))))
    assert result.filter("sanitized_text = 'ask per* [EMAIL]'").count() == 10_000
    assert max(sizes) < 10 * 10_000


def test_overwrites_existing_spans_column_and_handles_empty_table(spark):
    result = sanitize(make_docs_df(spark, [], "spans"))
    assert (
        result.columns == ["doc_id", "text", "odd.name", "spans", "sanitized_text"]
        and result.collect() == []
    )


@pytest.mark.parametrize("least_texts", [1, 2])
def test_no_task_needs_two_python_workers(spark, least_texts):
    result = sanitize(
        make_docs_df(spark, [(1, "ask okoro a@b.example"), (2, "ask")]),
        least_texts=least_texts,
    )
    _, plan_between_udfs, *upstream_plans = executed_plan(result).split(
        "ArrowEvalPython"
    )
    assert upstream_plans and "ShuffleQueryStage" in plan_between_udfs


def test_sample_corpus(spark, data_dir, documents):
    def format_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )

    expected = []
    for (doc_id, text), term_spans in zip(
        documents.items(), disclosing_spans(list(documents.values())), strict=True
    ):
        entity_spans = brute_force.identifiers(text)
        counts = [
            sum(span[0] == kind for span in entity_spans)
            for kind in brute_force.IDENTIFIER_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(format_spans(entity_spans).encode()).hexdigest(),
                format_spans(entity_spans + term_spans),
            )
        )
    assert row_multiset(queries.personal_data(spark, data_dir)) == row_multiset(
        expected
    )
