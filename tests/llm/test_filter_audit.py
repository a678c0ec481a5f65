"""Test the filter-order audit against applying the filters sequentially to synthetic rows."""

from random import Random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from onefold.functions.frames import create_literal_df
from onefold.llm import audit_filters, queries, queries_sql
from onefold.llm.postings import difference, union
from tests.helpers import assert_equals_sql
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, random_text

id_sets = st.sets(st.integers(-5, 60))
FLAGS_SCHEMA = "doc_id bigint, lang string, kept boolean, part boolean, origin boolean, flag_0 boolean"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(id_sets, st.lists(id_sets, max_size=5))
def test_posting_list_merges_match_set_operations(ids, other_sets):
    merged = union(map(sorted, other_sets))
    assert merged == sorted(set().union(*other_sets))
    assert difference(sorted(ids), merged) == sorted(ids.difference(*other_sets))


def test_difference_avoids_full_scan_of_long_posting_list():
    assert difference([5, 10**9, 10**12 + 1], range(0, 10**15, 2)) == [5, 10**12 + 1]


def test_empty_table_returns_no_rows_and_empty_filters_raise(spark):
    docs = create_literal_df(spark, [], FLAGS_SCHEMA)
    assert audit_filters(docs, {"A": F.col("kept")}, part=F.col("lang")).count() == 0
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(docs, {}, part=F.col("lang"))


def test_sample_corpus_matches_reference_sql(spark, data_dir, duck):
    assert_equals_sql(
        queries.filter_interactions(spark, data_dir),
        duck,
        queries_sql.FILTER_INTERACTIONS,
    )


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    rng, duck = Random(2), duckdb.connect()
    texts = [
        random_text(rng, n_words, vocab_size)
        for n_words in (199, 200)
        for vocab_size in (100, 130, 10**6)
    ]
    texts += [
        LONG_TEXT,
        texts[-1],
        f"{texts[-1]}\x0b|",
        "ABC" + "😀" * 97,
        "ABC" + "😀" * 96,
        "a a a\x0ca a\ra",
    ]
    documents = [
        (*row, rng.choice(["en", None]), "x")
        for row in (*enumerate(texts), *EDGE_CASE_ROWS)
    ]
    tables = {
        "documents": (
            documents,
            "doc_id bigint, text string, lang string, words string",
        ),
        "labels": (
            [(0, 1, 1), (0, 1, 0), (7, None, 1), (905, 1, None)],
            "doc_id bigint, quality int, toxic int",
        ),
    }
    for name, (rows, schema) in tables.items():
        create_literal_df(spark, rows, schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
        duck.execute(
            f"CREATE VIEW {name} AS FROM '{tmp_path}/{name}.parquet/*.parquet'"
        )
    assert_equals_sql(
        queries.filter_interactions(spark, str(tmp_path)),
        duck,
        queries_sql.FILTER_INTERACTIONS,
    )
