"""Determine which masters to rebuild, delete or hold when a source system is retired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.operators.joins import lookup_join
from onefold.operators.matching import record_order_expr
from onefold.specs import RECORD_KEY, Domain, Source


def rebuild_master_values(
    records: DataFrame, links: DataFrame, domain: Domain
) -> DataFrame:
    """Return each attribute's latest non-null value and the latest timestamp for each ``master_id`` with records.

    Timestamp ties are broken by the lowest source id, then by the standard record order.
    """
    linked_records = lookup_join(
        records, links.select(*RECORD_KEY, "master_id"), RECORD_KEY
    )
    latest_exprs = (
        f"min_by({name}, if({name} IS NULL, NULL, _order)) AS {name}"
        for name in domain.attribute_names
    )
    return (
        linked_records.withColumn(
            "_order", F.expr(record_order_expr(domain, *RECORD_KEY))
        )
        .groupBy("master_id")
        .agg(
            *map(F.expr, latest_exprs),
            F.max("last_modified_ts").alias("last_modified_ts"),
        )
    )


def compute_retirement_outcomes(
    source: Source,
    links: DataFrame,
    remaining_records: DataFrame,
    held_masters: DataFrame,
    domain: Domain,
) -> DataFrame:
    """Compute the retirement outcome for each ``master_id`` linked to the source.

    ``links`` must contain all links of those masters. The ``action`` is ``held`` for masters in ``held_masters``,
    ``deleted`` for those with no ``remaining_records``, and otherwise ``rebuilt``, with values from
    :func:`rebuild_master_values`. Link counts are reported as ``links_removed`` and ``links_left``.
    """
    source_link_count = F.count_if(F.col("source_id") == source.id).alias("_own")
    link_counts = links.groupBy("master_id").agg(
        F.count("*").alias("_all"), source_link_count
    )
    rebuilt_df = rebuild_master_values(remaining_records, links, domain).withColumn(
        "_supported", F.lit(True)
    )
    return (
        link_counts.join(rebuilt_df, "master_id", "left")
        .join(
            held_masters.selectExpr("master_id", "true AS _held").distinct(),
            "master_id",
            "left",
        )
        .withColumn(
            "action",
            F.expr(
                "CASE WHEN _held THEN 'held' WHEN _supported THEN 'rebuilt' ELSE 'deleted' END"
            ),
        )
        .withColumn(
            "links_removed",
            F.expr(
                "CASE action WHEN 'held' THEN 0 WHEN 'rebuilt' THEN _own ELSE _all END"
            ),
        )
        .selectExpr(
            "master_id",
            "action",
            *domain.record_values,
            "links_removed",
            "_all - links_removed AS links_left",
        )
    )
