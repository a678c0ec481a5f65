"""Exact substring deduplication: remove long repeated passages by sorting the suffixes of the corpus."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.frames import first_per_key, union_all
from onefold.llm.arrays import merged
from onefold.llm.prefix_doubling import find_tied_suffixes
from onefold.llm.prefix_sums import with_prefix_sums
from onefold.llm.rows import text_digest, unwrap_rows, wrap_rows
from onefold.llm.scratch import ScratchSpace
from onefold.llm.stretches import MIN_ANCHOR_BYTES, prefilter_by_anchor, with_runs
from onefold.llm.tasks import annotate, text_bytes
from onefold.operators.joins import lookup_join


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 100,
    *,
    anchor_shares: Sequence[float] = (0.56, 0.9),
    first_bytes: int = 32,
) -> DataFrame:
    """Deduplicate passages in ``text``, adding ``n_bytes``, ``removed_spans`` (UTF-8 byte ranges) and ``kept_bytes``.

    A byte is removed if it is part of a ``length``-byte substring that also starts earlier, either in a document with
    a smaller ``doc_id`` or in the same document. Substrings never cross document boundaries and are matched against
    the original input, so overlapping duplicates count. A removed span may split a multi-byte character.

    Suffixes are sorted by prefix doubling, starting from a prefix of ``first_bytes``. A suffix that ties with an earlier
    one is a duplicate. To reduce the sort input, identical texts are deduplicated first. Then, for each fraction in
    ``anchor_shares``, a prefilter with anchors of that fraction of ``length`` excludes windows known to be unique or
    duplicated. Both settings affect performance only, never the result.

    Null texts are treated as empty. A null ``doc_id`` sorts last, and different texts with the same id are ordered by
    hash. Duplicate rows count as one document, and each receives its result. Other columns are preserved unless their
    names conflict with the output columns.
    Empty input returns no rows. Texts are never split, so each must fit in a task's memory.
    """
    if (
        length < 2
        or first_bytes < 1
        or not all(0 < fraction <= 1 for fraction in anchor_shares)
    ):
        raise ValueError(
            "length must be at least 2, first_bytes at least 1, and anchor shares above 0 and at most 1"
        )
    texts = docs.select(
        "doc_id",
        text_digest(),
        text_bytes(),
        F.octet_length("text").cast("bigint").alias("size"),
    )
    texts = texts.filter(F.col("size") >= length)
    first_occurrences = texts.groupBy("digest", "size").agg(
        F.min("doc_id").alias("first_id")
    )
    text_offsets, _ = with_prefix_sums(
        first_occurrences, [F.asc_nulls_last("first_id"), "digest"]
    )
    text_offsets = text_offsets.selectExpr(
        "digest", "first_id", "size", "size_before AS position"
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_texts = first_per_key(texts, ["digest"], ["doc_id"]).join(
            text_offsets.select("digest", "position"), "digest"
        )
        initial_stretches = distinct_texts.selectExpr(
            "position", "size", "text", f"array(0L, size - {length - 1}) AS runs"
        )
        stretches, duplicate_dfs = scratch.table(initial_stretches, "texts"), []
        for anchor_bytes in (int(fraction * length) for fraction in anchor_shares):
            if anchor_bytes >= MIN_ANCHOR_BYTES:
                remaining, duplicate_runs = prefilter_by_anchor(
                    stretches, length, anchor_bytes, scratch
                )
                scratch.drop(stretches)
                stretches = remaining
                duplicate_dfs.append(duplicate_runs)
        tied_suffixes = find_tied_suffixes(stretches, length, first_bytes, scratch)
        duplicate_dfs.append(
            tied_suffixes.filter("NOT is_first").selectExpr("position", "1L AS windows")
        )
        runs = with_runs(
            text_offsets.select("position", "size"), union_all(duplicate_dfs)
        ).drop("size")
        runs_by_digest = scratch.keep(
            text_offsets.join(runs, "position", "left"), "repeated-passages"
        )

    # If the same text appears in an earlier document, all of its windows are duplicates.
    doc_runs = F.expr(
        f"if(size IS NULL OR row.doc_id <=> first_id, runs, array(0L, size - {length - 1}))"
    )
    joined_df = lookup_join(
        wrap_rows(docs, digest=text_digest()), runs_by_digest, ["digest"], "left"
    )
    deduplicated_df = annotate(
        joined_df.select("row", "row.text", doc_runs.alias("runs")),
        partial(map, partial(_cut, length)),
        "n_bytes bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary",
        F.col("runs"),
    )
    return unwrap_rows(deduplicated_df, "n_bytes", "removed_spans", "kept_bytes")


def _cut(
    length: int, text: bytes, runs: list[int] | None
) -> tuple[int, list[tuple[int, int]], bytes]:
    if not runs:
        return len(text), [], text
    starts, ends = map(
        np.ndarray.tolist,
        merged(np.array(runs[::2]), np.array(runs[1::2]) + length - 1),
    )
    kept_bytes = b"".join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )
    return len(text), list(zip(starts, ends, strict=True)), kept_bytes
