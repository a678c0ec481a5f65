"""Exact Jaccard similarity join on word shingles, used to group and drop near duplicates."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.frames import first_per_key
from onefold.llm.crowds import BLOCK_KEY, thinned
from onefold.llm.graph import compare_in_tiles, component_leaders
from onefold.llm.repeats import with_repeated_keys
from onefold.llm.rows import text_digest, unwrap_rows, wrap_rows
from onefold.llm.scratch import ScratchSpace
from onefold.llm.segments import Partition, allocate
from onefold.llm.shingles import encode_shingle_sets
from onefold.llm.tasks import Columns, annotate, map_groups, map_texts
from onefold.operators.joins import broadcast_if_small, lookup_join
from onefold.operators.numbering import assign_ids

TILE_SHINGLES = 200_000
SET_OVERHEAD_SHINGLES = 200
ALLOCATION_SHINGLES = 200_000
HAS_WORDS = r"coalesce(row.text RLIKE '[^\\x20\\x09-\\x0D]', false)"
TEXT = "cast(row.text AS binary) AS text"


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Add ``n_shingles`` (shingle set size) and ``component_id`` (smallest ``doc_id`` in the connected component).

    Shingles are the distinct ``width``-word n-grams of ``text``, split on ASCII whitespace with A-Z lowercased. A
    shorter text is a single shingle. Two documents are connected if their Jaccard similarity is at least ``threshold``,
    and grouping is transitive. The result is exact: :mod:`onefold.llm.segments` generates every candidate, and
    candidates are verified against their actual words.

    A text that is null or has no words has an empty set and matches nothing. A null ``doc_id`` sorts last. Every row
    gets a result, including duplicates, and other columns are preserved unless they collide with an output column.
    Empty input returns no rows. Long texts are not split and must fit in a task's memory.
    """
    rows = wrap_rows(docs, digest=text_digest())
    with ScratchSpace(docs.sparkSession) as scratch:
        texts, leaders = _find_components(
            rows, _build_partition(threshold, width), scratch
        )
        groups = texts.join(leaders, "node", "left").selectExpr(
            "digest", "size", "coalesce(component_id, id) AS id"
        )
        groups = scratch.keep(groups, "near-duplicates")
    new_columns = {
        "n_shingles": F.coalesce("size", F.lit(0)),
        "component_id": F.coalesce("id", "row.doc_id"),
    }
    return unwrap_rows(
        lookup_join(rows, groups, ["digest"], "left").withColumns(new_columns),
        *new_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each :func:`group_near_duplicates` group.

    Rows without words belong to no group and are always kept.
    """
    rows = wrap_rows(docs, digest=text_digest())
    with ScratchSpace(docs.sparkSession) as scratch:
        texts, leaders = _find_components(
            rows, _build_partition(threshold, width), scratch
        )
        duplicates = broadcast_if_small(leaders.filter("NOT is_leader").select("node"))
        deduplicated = scratch.keep(
            texts.join(duplicates, "node", "left_anti").select("row"),
            "distinct-documents",
        )
    return unwrap_rows(
        deduplicated.union(rows.filter(f"NOT {HAS_WORDS}").select("row"))
    )


def _build_partition(threshold: float, width: int) -> Partition:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must be above 0 and at most 1, and width positive")
    return Partition(Fraction(threshold).limit_denominator(10_000), width)


def _find_components(
    rows: DataFrame, partition: Partition, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the first row of each distinct text with a ``node`` id, and the component leaders of connected nodes."""
    distinct_texts = first_per_key(
        rows.filter(HAS_WORDS), ["digest"], ["row.doc_id NULLS LAST"]
    )
    schema = (
        "size bigint, placements array<struct<filled: bigint, differences: bigint>>"
    )
    annotated = annotate(
        distinct_texts.select("*", "row.text"), partition.describe, schema
    )
    numbered = annotated.drop("text").selectExpr(
        "*", "row.doc_id AS id", "monotonically_increasing_id() AS node"
    )
    texts = scratch.table(numbered, "texts")

    sets = scratch.table(_sets_with_candidates(texts, partition, scratch), "sets")
    edges = _links(
        _build_candidate_neighbourhoods(sets, partition, scratch),
        sets,
        partition,
        scratch,
    )
    leaders = component_leaders(sets, edges).join(
        sets.select("node", "text_node"), "node"
    )
    return texts, leaders.selectExpr("text_node AS node", "is_leader", "component_id")


def _sets_with_candidates(
    texts: DataFrame, partition: Partition, scratch: ScratchSpace
) -> DataFrame:
    """Prune sets with too many unshared segments to match any other set. This removes most of a typical corpus.

    The remaining sets are renumbered by ascending count of unshared segments, so the smallest node in a cluster of
    near duplicates tends to be the original that the others derive from.
    """
    total_shingles = texts.agg(F.sum("size")).first()[0] or 0
    shared = with_repeated_keys(
        texts.selectExpr("node", TEXT),
        partition.filled_segments,
        "key bigint, placement bigint",
        expected_rows=2 * total_shingles * min(partition.segments_per_shingle, 1),
    )
    counts = shared.groupBy(
        F.expr("placement div 2 AS node"), F.expr("int(placement % 2) AS visiting")
    ).count()
    candidate_sets = (
        texts.selectExpr("node", "posexplode(placements) AS (visiting, placement)")
        .join(counts, ["node", "visiting"], "left")
        .withColumn("unshared", F.expr("placement.filled - coalesce(count, 0)"))
        .filter("unshared <= placement.differences")
        .groupBy("node")
        .agg(
            F.expr("bit_or(shiftleft(1, visiting)) AS open"),
            F.expr("min(unshared) AS unshared"),
        )
    )
    renumbered, _ = assign_ids(
        scratch.table(candidate_sets, "open-sets"),
        ["unshared", "node"],
        column="number",
    )
    return texts.join(broadcast_if_small(renumbered), "node").selectExpr(
        "number AS node", "node AS text_node", "id", "size", "open", TEXT
    )


def _build_candidate_neighbourhoods(
    sets: DataFrame, partition: Partition, scratch: ScratchSpace
) -> DataFrame:
    """Group candidate nodes by ``pivot`` without enumerating pairs.

    The pivot of a posting list is its smallest node. Each output ``node`` probes (``seeks``) or is indexed in
    (``is_listed``) one of the pivot's lists. Every similar pair is a probing node and an indexed node of some pivot.
    """
    schema = "key bigint, whole boolean, empty boolean, placement bigint, segment int, depths int"
    signatures = map_texts(
        sets.select("node", "open", "text"), partition.signatures, schema
    )
    segments = signatures.filter("whole")
    # A deletion signature is only needed if it matches a whole segment of another set.
    deletions = lookup_join(
        signatures.filter("NOT whole"),
        segments.select("key").distinct(),
        ["key"],
        "left_semi",
    )
    signatures = scratch.table(segments.unionByName(deletions), "signatures")

    index = signatures.filter("placement % 2 = 0").selectExpr(
        "key", "whole", "placement div 2 AS node"
    )
    lengths = index.groupBy("key").agg(
        F.expr("count_if(whole) AS wholes"), F.expr("count_if(NOT whole) AS deletions")
    )
    num_batches = (sets.agg(F.sum("size")).first()[0] or 0) // ALLOCATION_SHINGLES + 1
    costs = lookup_join(signatures, lengths, ["key"], "left").fillna(0)
    costs = costs.withColumn("batch", F.expr(f"placement div 2 % {num_batches}"))
    probes = scratch.table(
        map_groups(
            costs, ["batch"], allocate, "key bigint, whole boolean, node bigint"
        ),
        "probes",
    )

    entries = probes.selectExpr("*", "true AS seeks").union(
        index.selectExpr("*", "false AS seeks")
    )
    pivot = F.expr("min(if(seeks, NULL, node)) AS pivot")
    posting_lists = entries.groupBy("key", "whole").agg(
        pivot, F.expr("any(seeks) AS used")
    )
    neighbourhoods = (
        lookup_join(entries, posting_lists.filter("used"), ["key", "whole"])
        .groupBy("pivot", "node")
        .agg(
            F.expr("any(seeks) AS seeks"),
            F.expr("any(NOT seeks) AS is_listed"),
            F.count("*").alias("meetings"),
        )
        .join(
            sets.selectExpr("node", f"size + {SET_OVERHEAD_SHINGLES} AS weight"), "node"
        )
    )
    neighbourhoods = scratch.table(neighbourhoods, "neighbourhoods")
    scratch.drop(signatures, probes)
    return neighbourhoods


def _links(
    neighbourhoods: DataFrame,
    sets: DataFrame,
    partition: Partition,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return verified edges ``(a, b)`` that give the same connected components as the full set of similar pairs.

    The first pass compares each node with its most frequent pivot, which connects a cluster of near duplicates at
    linear cost. A pivot and its matches form a cluster (``clan``) whose members need no further comparison with each
    other. The second pass therefore only compares nodes outside a neighbourhood's largest cluster with the rest of
    that neighbourhood, skipping candidates pruned by :mod:`onefold.llm.crowds`.
    """

    def verify_blocks(sides: DataFrame, *keys: str) -> DataFrame:
        sides = scratch.table(sides, "sides")
        verify = partial(_verify_candidates, partition)
        edges = compare_in_tiles(
            sides,
            keys,
            sets.select("node", "text"),
            verify,
            "a bigint, b bigint",
            TILE_SHINGLES,
        )
        return scratch.table(edges, "edges")

    top_pivots = first_per_key(
        neighbourhoods.filter("node != pivot"), ["node"], ["meetings DESC", "pivot"]
    )
    star_roles = (
        "stack(2, pivot, 1L, true, node, weight, false) AS (node, weight, is_left)"
    )
    star_edges = verify_blocks(
        top_pivots.selectExpr("pivot", star_roles).distinct(), "pivot"
    )

    members = lookup_join(
        neighbourhoods,
        star_edges.selectExpr("b AS node", "a AS clan"),
        ["node"],
        "left",
    )
    members = members.withColumn("clan", F.coalesce("clan", "node"))
    cluster_sizes = members.groupBy("pivot", "clan").count()
    largest = first_per_key(
        cluster_sizes, ["pivot"], ["count DESC", "clan"]
    ).selectExpr("pivot", "clan AS largest")
    # Probing nodes outside the largest cluster are compared with all indexed nodes.
    # Indexed nodes outside it are compared with the remaining probing nodes.
    roles = """stack(4,
        0, true, seeks AND clan != largest,      0, false, is_listed,
        1, true, is_listed AND clan != largest,  1, false, seeks AND clan = largest) AS (half, is_left, applies)"""
    sides = lookup_join(members, largest, ["pivot"]).selectExpr(
        "pivot", "node", "weight", roles
    )
    return star_edges.union(
        verify_blocks(
            thinned(sides.filter("applies").drop("applies"), sets, partition, scratch),
            *BLOCK_KEY,
        )
    )


def _verify_candidates(
    partition: Partition, left: pa.Table, right: pa.Table
) -> Columns:
    """Compare every left set with every right set, returning edges from each component's first node to the others."""
    combined = pa.concat_tables([left, right])
    shingles, bounds = encode_shingle_sets(
        combined["text"].to_pylist(), partition.width
    )
    nodes = combined["node"].to_numpy()
    sizes = np.diff(bounds)
    right_shingles = shingles[bounds[len(left)] :]
    right_starts = bounds[len(left) : -1] - bounds[len(left)]
    roots = np.arange(len(nodes))
    in_set = np.zeros(shingles.max() + 1, np.int32)
    for row in range(len(left)):
        left_shingles = shingles[bounds[row] : bounds[row + 1]]
        in_set[left_shingles] = 1
        intersection = np.add.reduceat(in_set[right_shingles], right_starts).astype(
            np.int64
        )
        in_set[left_shingles] = 0
        union = sizes[row] + sizes[len(left) :] - intersection
        is_similar = (
            intersection * partition.threshold.denominator
            >= union * partition.threshold.numerator
        )
        if is_similar.any():
            roots_to_merge = np.append(roots[len(left) :][is_similar], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_edge = nodes[roots] != nodes
    return {"a": nodes[roots][has_edge], "b": nodes[has_edge]}
