"""Prune large blocks of candidates that share content but rarely match, such as pages built from one template.

Candidates are grouped into blocks keyed by (``pivot``, ``half``), where each ``node`` with ``is_left`` set is paired
with every node on the right. The probe side looks for sets no larger than its own on the opposite (index) side.
The left side probes in half 0 and the right side in half 1. No step in this module drops a similar pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.repeats import with_repeated_keys
from onefold.llm.scratch import ScratchSpace
from onefold.llm.segments import Partition
from onefold.llm.shingles import hash_shingle_sets
from onefold.llm.tasks import Columns
from onefold.operators.joins import lookup_join, semi_join_keys

BLOCK_KEY = ["pivot", "half"]
IS_PROBE_SQL = "(is_left = (half = 0))"
PAIR_COUNT_SQL = "double(count_if(is_left)) * count_if(NOT is_left)"


def thinned(
    candidates: DataFrame, sets: DataFrame, partition: Partition, scratch: ScratchSpace
) -> DataFrame:
    """Prune and merge blocks while keeping every similar pair. ``sets`` has each node's ``size`` and ``text``."""
    candidates = scratch.table(candidates, "candidates")
    two_sided_blocks = (
        candidates.groupBy(*BLOCK_KEY)
        .agg(F.expr(f"{PAIR_COUNT_SQL} AS pairs"))
        .filter("pairs > 0")
        .drop("pairs")
    )
    candidates = scratch.table(
        lookup_join(candidates, two_sided_blocks, BLOCK_KEY), "two-sided"
    )
    if candidates.isEmpty():
        return candidates
    return _merged(
        scratch.table(
            _prune_by_overlap_bound(candidates, sets, partition, scratch),
            "within-reach",
        ),
        scratch,
    )


def _prune_by_overlap_bound(
    candidates: DataFrame, sets: DataFrame, partition: Partition, scratch: ScratchSpace
) -> DataFrame:
    """Drop nodes that share too few shingles with other candidates to reach the similarity threshold.

    At Jaccard threshold ``t``, similar sets overlap by at least ``t / (1 + t)`` of their combined size. A match for
    an index-side set is at least as large as that set, and a match for a probe-side set is at least as large as
    the block's smallest index-side set.
    """
    texts = scratch.table(
        semi_join_keys(sets.select("node", "size", "text"), candidates.select("node")),
        "contested",
    )
    total_shingles = texts.agg(F.sum("size")).first()[0]
    repeated = with_repeated_keys(
        texts,
        partial(_explode_shingles, partition.width),
        "key bigint, node bigint",
        total_shingles,
    )
    shared_counts = (
        repeated.groupBy("node")
        .agg(F.count("*").alias("shared"))
        .join(texts.select("node", "size"), "node")
    )
    with_counts = lookup_join(
        candidates, scratch.table(shared_counts, "shared-shingles"), ["node"]
    )
    scratch.drop(texts)

    overlap_ratio = partition.threshold / (1 + partition.threshold)
    overlap_predicate = f"{overlap_ratio.denominator} * shared >= {overlap_ratio.numerator} * (size + {{partner}})"
    index_side = with_counts.filter(
        f"NOT {IS_PROBE_SQL} AND {overlap_predicate.format(partner='size')}"
    )
    min_sizes = index_side.groupBy(*BLOCK_KEY).agg(F.min("size").alias("smallest"))
    probe_side = lookup_join(with_counts.filter(IS_PROBE_SQL), min_sizes, BLOCK_KEY)
    probe_side = probe_side.filter(
        f"size >= smallest AND {overlap_predicate.format(partner='smallest')}"
    )
    return index_side.select(*candidates.columns).union(
        probe_side.select(*candidates.columns)
    )


def _merged(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Merge overlapping blocks when that reduces the pair count, to avoid comparing a pair once per pivot.

    Blocks are considered overlapping if they have the same ``hub``: the minimum pivot of any of their nodes.
    """
    min_pivots = candidates.groupBy("node", "half").agg(F.min("pivot").alias("hub"))
    blocks = lookup_join(candidates, min_pivots, ["node", "half"]).groupBy(*BLOCK_KEY)
    blocks = scratch.table(
        blocks.agg(F.min("hub").alias("hub"), F.expr(f"{PAIR_COUNT_SQL} AS pairs")),
        "hubs",
    )
    with_hubs = lookup_join(
        candidates, blocks.filter("pairs > 0").drop("pairs"), BLOCK_KEY
    )
    unmerged_counts = blocks.groupBy("hub", "half").agg(F.sum("pairs").alias("apart"))
    merged_counts = (
        with_hubs.drop("pivot")
        .distinct()
        .groupBy("hub", "half")
        .agg(F.expr(f"{PAIR_COUNT_SQL} AS together"))
    )
    with_counts = lookup_join(
        with_hubs, merged_counts.join(unmerged_counts, ["hub", "half"]), ["hub", "half"]
    )
    # Merged blocks get negative pivots to avoid collisions with existing block keys.
    return (
        with_counts.withColumn("pivot", F.expr("if(together < apart, -1 - hub, pivot)"))
        .select(*candidates.columns)
        .distinct()
    )


def _explode_shingles(width: int, sets: pa.RecordBatch) -> Columns:
    hashes, bounds = hash_shingle_sets(sets["text"].to_pylist(), width)
    return {"key": hashes, "node": np.repeat(sets["node"].to_numpy(), np.diff(bounds))}
