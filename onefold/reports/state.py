"""Data quality reports that compare stored masters and links with the source records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.cleaning import without_placeholders
from onefold.functions.frames import create_literal_df, union_all
from onefold.operators.joins import lookup_join
from onefold.operators.links import resolved_links
from onefold.operators.resolution import State
from onefold.specs import RECORD_KEY, Domain


def link_summary(links: DataFrame, domain: Domain) -> DataFrame:
    """Count the links, resolved links and distinct linked masters for each configured source."""
    sources = create_literal_df(
        links.sparkSession,
        [(source.id, domain.name, source.name) for source in domain.sources],
        "source_id bigint, domain_name string, source_name string",
    )
    counts = links.groupBy("source_id").agg(
        F.count("*").alias("link_count"),
        F.count("master_id").alias("resolved_links"),
        F.count_distinct("master_id").alias("master_count"),
        F.max("master_id").alias("max_master_id"),
    )
    summary = sources.join(counts, "source_id", "left").drop("source_id")
    return summary.fillna(0, ["link_count", "resolved_links", "master_count"])


def source_overlap(state: State) -> DataFrame:
    """Count the masters linked to each exact combination of sources, and those with duplicates within a source."""
    master_stats = (
        state.links.groupBy(F.col("master_id").alias("id"), "source_id")
        .agg(F.count("*").alias("links"))
        .groupBy("id")
        .agg(
            F.expr(
                "array_join(cast(sort_array(collect_list(source_id)) AS array<string>), ',') AS ids"
            ),
            F.expr("sum(links) AS links"),
            F.expr("max(links) > 1 AS has_duplicates"),
        )
    )
    return (
        state.master.select("id")
        .join(master_stats, "id", "left")
        .groupBy(F.expr("coalesce(ids, '') AS source_ids"))
        .agg(
            F.expr("count(*) AS master_count"),
            F.expr("coalesce(sum(links), 0) AS link_count"),
            F.expr("count_if(has_duplicates) AS masters_with_duplicates"),
        )
    )


def orphaned_state(state: State, records: DataFrame) -> DataFrame:
    """Return links and masters that no longer have a source record. Runs never delete these orphans.

    ``kind`` is ``link_without_record``, ``master_without_link`` or ``master_without_record``.
    """
    record_keys = (
        records.select(*RECORD_KEY).distinct().withColumn("backed", F.lit(True))
    )
    links = lookup_join(state.links, record_keys, RECORD_KEY, "left")
    orphaned_links = links.filter("backed IS NULL").selectExpr(
        "'link_without_record' AS kind",
        "id",
        "bigint(NULL) AS link_count",
        "last_modified_ts",
    )
    master_stats = links.groupBy(F.col("master_id").alias("id")).agg(
        F.count("*").alias("link_count"), F.max("backed").alias("backed")
    )
    orphaned_masters = (
        state.master.join(master_stats, "id", "left")
        .filter("backed IS NULL")
        .selectExpr(
            "if(link_count IS NULL, 'master_without_link', 'master_without_record') AS kind",
            "id",
            "coalesce(link_count, 0) AS link_count",
            "last_modified_ts",
        )
    )
    return union_all([orphaned_links, orphaned_masters])


def _distinct_identifiers(
    records: DataFrame, domain: Domain, identifier: str
) -> DataFrame:
    """Return each source record's distinct identifier values as ``number``, excluding nulls and placeholders."""
    identifier_values = without_placeholders(records, domain).selectExpr(
        *RECORD_KEY, f"{identifier} AS number"
    )
    return identifier_values.filter("number IS NOT NULL").distinct()


def identifier_conflicts(
    state: State, records: DataFrame, domain: Domain, identifier: str
) -> DataFrame:
    """Return masters whose records have conflicting identifier values, which suggests two people were merged.

    ``leading_number`` is the value with the most links, with ties broken by lowest value.
    """
    linked_identifiers = lookup_join(
        _distinct_identifiers(records, domain, identifier), state.links, RECORD_KEY
    )
    conflicts = (
        linked_identifiers.groupBy("master_id", "number")
        .agg(F.count("*").alias("holders"))
        .groupBy("master_id")
        .agg(
            F.expr("count(*) AS number_count"),
            F.expr("min_by(number, struct(-holders, number)) AS leading_number"),
        )
        .filter("number_count > 1")
    )
    link_counts = linked_identifiers.groupBy("master_id").agg(
        F.count_distinct(*RECORD_KEY).alias("link_count")
    )
    masters = state.master.selectExpr(
        "id AS master_id", f"{identifier} AS master_number"
    )
    return (
        conflicts.join(link_counts, "master_id")
        .join(masters, "master_id")
        .select(
            "master_id", "number_count", "link_count", "leading_number", "master_number"
        )
    )


def linkage_quality(
    state: State, records: DataFrame, domain: Domain, identifier: str
) -> DataFrame:
    """Compute pairwise precision and recall of the linkage, using an identifier as ground truth.

    Only links whose records have exactly one distinct identifier value are included. Pair counts are derived from
    group sizes.
    """
    ground_truth = (
        without_placeholders(records, domain)
        .groupBy(*RECORD_KEY)
        .agg(F.min(identifier).alias("number"), F.max(identifier).alias("greatest"))
        .filter("number = greatest")
    )
    pair_counts = (
        ground_truth.join(resolved_links(state.links, state.master), list(RECORD_KEY))
        .groupingSets(
            [["master_id"], ["number"], ["master_id", "number"]], "master_id", "number"
        )
        .agg(F.count("*").alias("links"))
        .withColumn("pairs", F.expr("links * (links - 1) DIV 2"))
    )
    return pair_counts.selectExpr(
        "coalesce(sum(links) FILTER (WHERE number IS NULL), 0) AS link_count",
        "coalesce(sum(pairs) FILTER (WHERE number IS NULL), 0) AS same_master_pairs",
        "coalesce(sum(pairs) FILTER (WHERE master_id IS NULL), 0) AS same_number_pairs",
        "coalesce(sum(pairs) FILTER (WHERE master_id IS NOT NULL AND number IS NOT NULL), 0) AS both_pairs",
    ).selectExpr(
        "*",
        "try_divide(both_pairs, same_master_pairs) AS pair_precision",
        "try_divide(both_pairs, same_number_pairs) AS pair_recall",
    )


def attribute_lineage(state: State, records: DataFrame, domain: Domain) -> DataFrame:
    """Count ``agreeing`` and ``disagreeing`` records per non-null master value, and find the latest agreeing record.

    Ties between agreeing records are broken by lowest source id, then lowest uid.
    """
    attributes = domain.attribute_names
    linked_records = lookup_join(
        records, state.links.select(*RECORD_KEY, "master_id"), RECORD_KEY
    )
    masters = state.master.selectExpr(
        "id AS master_id", f"struct({', '.join(attributes)}) AS own"
    )
    recency_sort_key = (
        "struct(last_modified_ts IS NULL AS undated, TIMESTAMP_NTZ '1970-01-01' - last_modified_ts AS age, "
        "source_id, uid, last_modified_ts AS record_ts)"
    )
    lineage_aggs = (
        F.struct(
            F.expr(f"count_if({name} = own.{name}) AS agreeing"),
            F.expr(f"count_if({name} != own.{name}) AS disagreeing"),
            F.expr(f"min(if({name} = own.{name}, witness, NULL)) AS witness"),
        ).alias(name)
        for name in attributes
    )
    joined_df = lookup_join(linked_records, masters, ["master_id"]).withColumn(
        "witness", F.expr(recency_sort_key)
    )
    stack_args = ", ".join(
        f"'{name}', own.{name} IS NOT NULL, {name}" for name in attributes
    )
    return (
        masters.join(
            joined_df.groupBy("master_id").agg(*lineage_aggs), "master_id", "left"
        )
        .selectExpr(
            "master_id",
            f"stack({len(attributes)}, {stack_args}) AS (attribute_name, is_set, evidence)",
        )
        .filter("is_set")
        .selectExpr(
            "master_id",
            "attribute_name",
            "coalesce(evidence.agreeing, 0) AS agreeing",
            "coalesce(evidence.disagreeing, 0) AS disagreeing",
            *(f"evidence.witness.{name}" for name in (*RECORD_KEY, "record_ts")),
        )
    )
