"""Test that the packed output reflects every pipeline stage and that intermediate tables are cleaned up."""

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from onefold.functions.frames import create_literal_df
from onefold.llm.scratch import ScratchSpace
from tests.helpers import row_multiset
from tests.llm.corpus import apply_random_edits, random_text

RARE_WORD = "w77"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, row string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def write_input_tables(spark, input_dir, texts=(), labels=(), benchmark=()):
    documents = [
        (doc_id, text, None, "web", None, "kept", "kept") for doc_id, text in texts
    ]
    for name, rows in (
        ("documents", documents),
        ("labels", labels),
        ("benchmark", benchmark),
    ):
        create_literal_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return str(input_dir)


def test_pipeline_drops_or_redacts_injected_cases_and_keeps_clean_documents(
    spark, tmp_path, library_ids
):
    rng = Random(13)
    clean = [
        *((i, random_text(rng, 100, 50)) for i in range(60)),
        (60, random_text(rng, 30_000, 50)),
    ]
    clean += [(61, None), (62, ""), (None, random_text(rng, 100, 50))]
    # Synthetic low-quality documents, benchmark item and IP address.
    low_quality = [
        (100 + i, random_text(rng, 100, 50).replace(" ", " | ")) for i in range(30)
    ]
    item = random_text(rng, 20, 50)
    pii_context = f"{random_text(rng, 100, 50)} {RARE_WORD}"
    injected = [
        clean[0],
        (200, clean[1][1]),
        (201, apply_random_edits(rng, clean[2][1], 1)),
    ]
    injected += [
        (202, f"{random_text(rng, 80, 50)} {item}"),
        (203, f"{pii_context} 192.0.2.7"),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in clean[:-1] + low_quality]

    packed_df = corpus_pipeline.run(
        spark,
        write_input_tables(
            spark, tmp_path, clean + low_quality + injected, labels, [(1, item)]
        ),
    )
    token_ids = {
        i: np.array([*library_ids(text), 0], "<u4")
        for i, text in [*clean, (203, f"{pii_context} [IP]")]
    }
    expected = [
        (i, pos, ids[pos : pos + 1024].tobytes())
        for i, ids in token_ids.items()
        for pos in range(0, len(ids), 1024)
    ]
    assert row_multiset(
        packed_df.select("doc_id", "start", "token_ids")
    ) == row_multiset(expected)


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    input_dir = write_input_tables(spark, tmp_path)
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = [stage(spark, docs, input_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    assert [result.count() for result in results] == [0] * 5


def test_scratch_space_deletes_only_temporary_tables_on_failure(spark):
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark) as scratch:
        tables = [
            scratch.table(spark.range(1), "passing"),
            scratch.keep(spark.range(1), "lasting"),
        ]
        files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
        raise ZeroDivisionError
    assert [file.exists() for file in files] == [False, True]
