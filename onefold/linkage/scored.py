"""Matching cascade that scores unmatched records with a trained model before creating new masters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import materialize, materialize_as_table
from onefold.functions.cleaning import without_placeholders
from onefold.functions.frames import union_all
from onefold.linkage.candidates import Comparison, distinct_candidate_pairs
from onefold.linkage.classifier import MatchModel, with_similarity_levels
from onefold.operators.cascade import CascadeResult, build_cascade_steps, resolve_batch
from onefold.operators.joins import lookup_join, semi_join_keys, upsert
from onefold.operators.matching import (
    apply_survivorship,
    choose_masters,
    remove_matched,
)
from onefold.specs import ConfigError, Domain, Rule

SCORED_STEP = 0
DECISION_SCHEMA = "uid string, candidate_id bigint, score double, is_sure boolean"
SAME_MASTER = Rule("same_master", ("id",))


@dataclass(frozen=True)
class Thresholds:
    """Match score thresholds.

    Attributes:
        sure: Minimum score for accepting a match without manual review.
        doubtful: Minimum score for a possible match. Lower scores are non-matches.
    """

    sure: float = 0.95
    doubtful: float = 0.5

    def __post_init__(self) -> None:
        if not 0 <= self.doubtful <= self.sure:
            raise ConfigError(
                f"thresholds must satisfy 0 <= doubtful <= sure, got {self}"
            )


@dataclass(frozen=True)
class ScoredResolution(CascadeResult):
    """Cascade result with the ``decisions`` from :func:`score_candidates`. Scored links have ``step_no`` 0."""

    decisions: DataFrame


def score_candidates(
    records: DataFrame,
    master: DataFrame,
    domain: Domain,
    model: MatchModel,
    comparison: Comparison,
    thresholds: Thresholds,
) -> DataFrame:
    """Return the best ``candidate_id``, its ``score`` and an ``is_sure`` flag for each uid with a possible match.

    ``is_sure`` is true if exactly one master reaches ``thresholds.sure``, and does so without an identifier
    conflict. Duplicate records are scored only once.
    """
    profile_sql = f"struct({', '.join(f'record.{column}' for column in comparison.columns)}) AS profile"
    pairs = with_similarity_levels(
        distinct_candidate_pairs(records, master, domain, comparison), comparison
    )
    is_confident = f"score >= {thresholds.sure}D"
    possible_matches = (
        pairs.withColumn("score", model.score())
        .filter(F.col("score") >= thresholds.doubtful)
        .selectExpr(
            profile_sql,
            "struct(score, -master.id AS negated_id) AS best",
            f"if({is_confident}, master.id, NULL) AS first_sure",
            f"if({is_confident}, master.id, NULL) AS last_sure",
            f"{is_confident} AND (master.copies > 1 OR label <=> 0) AS disputed",
        )
    )
    aggregations = [
        F.max(name).alias(name) for name in ("best", "last_sure", "disputed")
    ]
    aggregations.append(F.min("first_sure").alias("first_sure"))

    profiles = (
        without_placeholders(records, domain)
        .alias("record")
        .selectExpr("uid", profile_sql)
    )
    return (
        lookup_join(
            profiles,
            possible_matches.groupBy("profile").agg(*aggregations),
            ["profile"],
        )
        .groupBy("uid")
        .agg(*aggregations)
        .selectExpr(
            "uid",
            "-best.negated_id AS candidate_id",
            "best.score",
            "(first_sure = last_sure AND NOT disputed) IS TRUE AS is_sure",
        )
    )


def resolve_with_scores(
    staged: DataFrame,
    master: DataFrame,
    domain: Domain,
    label: str,
    *,
    model: MatchModel,
    comparison: Comparison = Comparison(),
    thresholds: Thresholds = Thresholds(),
    **cascade_options: object,
) -> ScoredResolution:
    """Like :func:`~onefold.operators.cascade.resolve_batch`, with scoring after the initial exact-match passes.

    A uid with a confident match is linked to that master and may update it. A uid with an uncertain match stays
    unresolved, so that no duplicate master is created while it awaits data steward review. The remaining records
    continue through the cascade.
    """
    exact_steps = build_cascade_steps(domain.rules)[: len(domain.rules)]
    exact = resolve_batch(
        staged, master, domain, label, steps=exact_steps, **cascade_options
    )
    master = materialize(exact.master)

    decisions = score_candidates(
        exact.unresolved, master, domain, model, comparison, thresholds
    )
    decisions = materialize_as_table(decisions, "decisions")
    scored = _link_confident_matches(exact.unresolved, master, decisions, domain, label)

    fallback = resolve_batch(
        remove_matched(exact.unresolved, decisions),
        scored.master,
        domain,
        label,
        **cascade_options,
    )
    versions = union_all(result.versions for result in (exact, scored, fallback))
    return ScoredResolution(
        master=fallback.master,
        changed_masters=fallback.master.join(versions, "id", "left_semi"),
        assignments=union_all(
            result.assignments for result in (exact, scored, fallback)
        ),
        unresolved=union_all([scored.unresolved, fallback.unresolved]),
        versions=versions,
        decisions=decisions,
    )


def _link_confident_matches(
    records: DataFrame,
    master: DataFrame,
    decisions: DataFrame,
    domain: Domain,
    label: str,
) -> CascadeResult:
    """Link the confident matches in ``decisions`` to their masters and return the uncertain ones as unresolved."""
    scored_records = lookup_join(
        records, decisions.selectExpr("uid", "candidate_id AS id", "is_sure"), ["uid"]
    )
    confident = scored_records.filter("is_sure")
    matched_masters = semi_join_keys(master, confident.select("id"))
    updated = (
        apply_survivorship(matched_masters, confident, SAME_MASTER, domain)
        .filter("updated")
        .drop("updated")
    )
    updated = materialize(updated.withColumn("last_modified_by", F.lit(label)))
    step_no = F.lit(SCORED_STEP).alias("step_no")
    return CascadeResult(
        master=materialize(upsert(master, updated, ["id"])),
        changed_masters=updated,
        assignments=choose_masters(
            confident.withColumnRenamed("id", "master_id")
        ).select("*", step_no),
        unresolved=scored_records.filter("NOT is_sure").select(*records.columns),
        versions=updated.select("id", *domain.record_values, step_no),
    )
