"""Data steward overrides for individual links, which take precedence over the match rules.

A decision identifies a link by ``source_id`` and ``uid``. Its ``decision`` is either ``assign``, which pins the link to
``master_id`` until superseded, or ``release``, which clears the link's master so that it is resolved again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import materialize
from onefold.operators.cascade import CascadeResult
from onefold.operators.joins import (
    broadcast_if_small,
    lookup_join,
    upsert_for_reuse,
    semi_join_keys,
    upsert,
)
from onefold.operators.masking import with_domain_tags
from onefold.operators.matching import (
    IS_MASTER_OUTDATED,
    choose_masters,
    latest_record_expr,
    survivorship_exprs,
)
from onefold.specs import RECORD_KEY, Domain

DECISION_SCHEMA = "source_id bigint, uid string, decision string, master_id bigint"

# Step number for manually assigned uids, which are resolved before the first cascade step.
ASSIGNED_STEP = 0


def review_decisions(
    decisions: DataFrame, links: DataFrame, master: DataFrame
) -> DataFrame:
    """Deduplicate and validate decisions, adding a rejection ``reason`` that is null for valid ones.

    The reasons are ``unknown_decision``, ``no_link``, ``no_master``, and ``conflicting`` for otherwise valid decisions
    that disagree on the same link. The ``master_id`` of a release is ignored. ``moves`` is true if the target differs
    from the link's current master. For a small set of decisions, links and masters are scanned without a shuffle.
    """
    target_expr = "if(decision = 'release', NULL, master_id) AS master_id"
    deduped = materialize(
        decisions.selectExpr(*RECORD_KEY, "decision", target_expr).distinct()
    )
    known_links = semi_join_keys(links, deduped.select(*RECORD_KEY)).selectExpr(
        *RECORD_KEY, "struct(master_id) AS _link"
    )
    masters = semi_join_keys(master, deduped.selectExpr("master_id AS id")).selectExpr(
        "id AS master_id", "id AS _master"
    )
    joined = lookup_join(
        lookup_join(deduped, known_links, RECORD_KEY, "left"),
        masters,
        ["master_id"],
        "left",
    )
    error_expr = """CASE WHEN (decision IN ('assign', 'release')) IS NOT TRUE THEN 'unknown_decision'
        WHEN _link IS NULL THEN 'no_link' WHEN decision = 'assign' AND _master IS NULL THEN 'no_master' END"""
    checked = materialize(
        joined.selectExpr(
            *deduped.columns,
            f"{error_expr} AS reason",
            "NOT master_id <=> _link.master_id AS moves",
        )
    )
    valid_counts = (
        checked.filter("reason IS NULL")
        .groupBy(*RECORD_KEY)
        .agg(F.count("*").alias("_sound"))
    )
    reason = F.coalesce("reason", F.when(F.col("_sound") > 1, "conflicting"))
    return (
        lookup_join(checked, valid_counts, RECORD_KEY, "left")
        .withColumn("reason", reason)
        .drop("_sound")
    )


def get_active_assignments(existing: DataFrame | None, applied: DataFrame) -> DataFrame:
    """Return the active assignments. A new decision on a link supersedes its ``existing`` assignment."""
    new = applied.filter("decision = 'assign'").select(*RECORD_KEY, "master_id")
    return (
        new
        if existing is None
        else new.unionByName(existing.join(applied, list(RECORD_KEY), "left_anti"))
    )


def resolve_assigned_first(
    assigned: DataFrame,
    resolve: Callable[..., CascadeResult],
    staged: DataFrame,
    master: DataFrame,
    domain: Domain,
    label: str,
    **options: object,
) -> CascadeResult:
    """Resolve the records of one source's ``assigned`` uids in a separate pass, then call ``resolve`` on the rest.

    An assigned record matches only its assigned master, regardless of match keys. The usual survivorship rules apply.
    """
    targets = broadcast_if_small(assigned.select("uid", "master_id"))
    records = materialize(lookup_join(staged, targets, ["uid"], "left"))
    matched = records.filter("master_id IS NOT NULL")
    latest = matched.groupBy(F.col("master_id").alias("id")).agg(
        F.expr(f"{latest_record_expr(domain)} AS newest")
    )
    other_cols = [
        column
        for column in master.columns
        if column not in (*domain.record_values, "last_modified_by")
    ]
    outdated = master.join(broadcast_if_small(latest), "id").filter(IS_MASTER_OUTDATED)
    updated = outdated.selectExpr(*other_cols, *survivorship_exprs(domain)).withColumn(
        "last_modified_by", F.lit(label)
    )
    updated = with_domain_tags(materialize(updated.select(*master.columns)), domain)

    unassigned = records.filter("master_id IS NULL").drop("master_id")
    result = resolve(
        unassigned, upsert_for_reuse(master, updated, "id"), domain, label, **options
    )
    step_expr = f"{ASSIGNED_STEP} AS step_no"
    return replace(
        result,
        changed_masters=upsert(updated, result.changed_masters, ["id"]),
        assignments=result.assignments.unionByName(
            choose_masters(matched).selectExpr("*", step_expr)
        ),
        versions=result.versions.unionByName(
            updated.selectExpr("id", *domain.record_values, step_expr)
        ),
    )
