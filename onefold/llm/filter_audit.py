"""Audit how many rows each pipeline filter removes under every possible filter order."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.functions.frames import create_literal_df
from onefold.llm.arrays import run_start_mask
from onefold.llm.postings import difference, union
from onefold.llm.rows import text_digest
from onefold.llm.tasks import arrow_schema, ship_package
from onefold.operators.joins import lookup_join

# Limits the size of the broadcast steps table: eight filters have 40,320 permutations.
MAX_FILTERS = 8
POSTINGS_SCHEMA = "part string, doc_ids array<bigint>, failing array<array<int>>, marked array<array<int>>"
COUNT_METRICS = ("kept", "removed", "redundant", "unique_fails", "shapley")


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    *,
    part: Column,
    watched: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return row count metrics per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps names to failure conditions, and ``watched`` defines row categories whose removal is tracked.
    ``filter_order`` joins the filter names, with commas unless all are one character. Metrics per step's ``filter``:

    - ``kept``: rows remaining after the step. ``removed``: rows dropped by it.
    - ``redundant``: failing rows that were already removed. ``unique_fails``: rows that fail only this filter.
    - ``<category>_lost``: rows in a watched category that the step removes.
    - ``shapley``: rows removed, summed over all permutations. Divide by their number to get the Shapley value.

    Each filter is evaluated once to build :func:`posting_lists`. A step's result depends only on the set of preceding
    filters, so each id range merges its posting lists once per set, and only the resulting counts are aggregated.

    Null conditions are treated as false and a null part as the empty string. All rows are counted, including
    duplicates and rows with a null ``doc_id``. Text is never shuffled. Empty input has no parts and returns no rows.
    Other columns are ignored regardless of their names.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"all orders can be listed for 1 to {MAX_FILTERS} filters")
    watched = watched or {}
    loss_cols = [f"lost_{i}" for i in range(len(watched))]
    schema = ", ".join(
        [
            "part string, earlier int, number int",
            *(f"{name} bigint" for name in (*COUNT_METRICS, *loss_cols)),
        ]
    )
    postings_df = posting_lists(
        docs, list(filters.values()), part=part, marks=list(watched.values())
    )
    range_metrics_df = postings_df.mapInArrow(
        partial(_compute_range_metrics, arrow_schema(schema)), schema
    )
    totals_df = range_metrics_df.groupBy("part", "earlier", "number").agg(
        *(F.sum(c).alias(c) for c in (*COUNT_METRICS, *loss_cols))
    )
    aliased_loss_cols = (
        F.col(c).alias(f"{category}_lost")
        for c, category in zip(loss_cols, watched, strict=True)
    )
    return totals_df.join(
        F.broadcast(_build_permutation_steps(docs.sparkSession, list(filters))),
        ["earlier", "number"],
    ).select(
        "part",
        "filter_order",
        "step",
        *COUNT_METRICS[:-1],
        *aliased_loss_cols,
        "shapley",
        "filter",
    )


def posting_lists(
    docs: DataFrame,
    filters: Sequence[Column],
    *,
    part: Column,
    marks: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per ``part`` and id range, with a posting list per filter (``failing``) and mark (``marked``).

    As in search index segments, each list holds ascending offsets into the range's sorted ``doc_ids``, which also
    distinguishes duplicate ids. A range is at most one Arrow batch, so a large part spans many ranges and tasks.
    """
    ship_package(docs.sparkSession)
    flags = [
        F.coalesce(condition, F.lit(False)).alias(f"flag_{i}")
        for i, condition in enumerate((*filters, *marks))
    ]
    part = F.coalesce(part.cast("string"), F.lit("")).alias("part")
    flags_df = docs.select(
        part,
        F.col("doc_id").cast("bigint"),
        F.spark_partition_id().alias("origin"),
        *flags,
    )
    partitioned_df = (
        flags_df.repartitionByRange("part", "doc_id", "origin")
        .sortWithinPartitions("part", "doc_id")
        .drop("origin")
    )
    return partitioned_df.mapInArrow(
        partial(_build_range_postings, arrow_schema(POSTINGS_SCHEMA), len(filters)),
        POSTINGS_SCHEMA,
    )


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return F.array_remove(
        F.split(
            F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " "), " "
        ),
        "",
    )


def text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and the ``text`` statistics used by heuristic filters.

    The statistics are ``n_words``, ``n_distinct`` (unique words), ``n_chars`` (code points), ``n_capitals`` (A-Z),
    ``has_markup`` (contains markup characters) and ``digest`` (content hash). Null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        *passthrough_cols,
        text.alias("text"),
        split_words(text).alias("words"),
    ).select(
        "doc_id",
        *passthrough_cols,
        F.size("words").cast("bigint").alias("n_words"),
        F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct"),
        F.length("text").cast("bigint").alias("n_chars"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        F.col("text").rlike("[#$%&*|]").alias("has_markup"),
        text_digest(),
    )


def flag_duplicates(df: DataFrame) -> DataFrame:
    """Add ``is_copy``: whether a row with a smaller ``doc_id`` has the same ``digest``. It is null for a null id."""
    digests_df = df.groupBy("digest").agg(
        F.min("doc_id").alias("_first"), F.count("*").alias("_copies")
    )
    joined_df = lookup_join(
        df, digests_df.filter("_copies > 1").drop("_copies"), ["digest"], "left"
    )
    return joined_df.withColumn(
        "is_copy", F.col("doc_id") > F.coalesce("_first", "doc_id")
    ).drop("_first")


def _build_permutation_steps(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build one row per permutation step, with its filter index (``number``) and a bitmask of ``earlier`` filters."""
    separator = "" if all(len(name) == 1 for name in names) else ","
    rows = [
        (
            separator.join(names[i] for i in order),
            step + 1,
            names[filter_idx],
            filter_idx,
            sum(1 << i for i in order[:step]),
        )
        for order in permutations(range(len(names)))
        for step, filter_idx in enumerate(order)
    ]
    return create_literal_df(
        spark,
        rows,
        "filter_order string, step int, filter string, number int, earlier int",
    )


def _build_range_postings(
    schema: pa.Schema, filters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part_starts = np.flatnonzero(
            run_start_mask(batch["part"].dictionary_encode().indices.to_numpy())
        ).tolist()
        for start, stop in pairwise([*part_starts, len(batch)]):
            parts, doc_ids, *flags = batch[start:stop].columns
            postings = [
                np.flatnonzero(flag.to_numpy(zero_copy_only=False)).tolist()
                for flag in flags
            ]
            yield pa.record_batch(
                [parts[:1], [doc_ids], [postings[:filters]], [postings[filters:]]],
                schema,
            )


def _compute_range_metrics(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, doc_ids, failing, marked in zip(*batch.columns, strict=True):
            rows = [
                (part.as_py(), *metrics)
                for metrics in _compute_filter_metrics(
                    len(doc_ids), failing.as_py(), marked.as_py()
                )
            ]
            yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema)


def _compute_filter_metrics(
    n_docs: int, failing: list[list[int]], marked: list[list[int]]
) -> Iterator[tuple[int, ...]]:
    """Yield (preceding filter bitmask, filter index, ``COUNT_METRICS``, losses) for each possible step in a range."""
    n_filters = len(failing)
    steps = []
    shapley = [0] * n_filters
    unique_fails = [0] * n_filters
    for applied_mask in range(2**n_filters - 1):
        already_removed = union(
            ids
            for filter_idx, ids in enumerate(failing)
            if applied_mask >> filter_idx & 1
        )
        n_later_filters = n_filters - 1 - applied_mask.bit_count()
        for filter_idx in (
            filter_idx
            for filter_idx in range(n_filters)
            if not applied_mask >> filter_idx & 1
        ):
            removed = difference(failing[filter_idx], already_removed)
            losses = [len(removed) - len(difference(removed, ids)) for ids in marked]
            steps.append(
                (
                    applied_mask,
                    filter_idx,
                    n_docs - len(already_removed) - len(removed),
                    len(removed),
                    losses,
                )
            )
            shapley[filter_idx] += (
                factorial(applied_mask.bit_count())
                * factorial(n_later_filters)
                * len(removed)
            )
            if not n_later_filters:
                unique_fails[filter_idx] = len(removed)
    for applied_mask, filter_idx, kept, removed, losses in steps:
        redundant = len(failing[filter_idx]) - removed
        yield applied_mask, filter_idx, kept, removed, redundant, unique_fails[
            filter_idx
        ], shapley[filter_idx], *losses
