"""Record linkage queries that find the missed and false matches left by exact matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.domains.patient import HOSPITAL, PATIENT
from onefold.execution import materialize
from onefold.linkage import clusters, spelling, weights
from onefold.linkage.candidates import Comparison, agreement_counts
from onefold.operators.joins import lookup_join
from onefold.operators.links import count_links_per_master
from onefold.plans import scoring, upkeep
from onefold.queries.workspace import ATTRIBUTES, Workspace

COMPARISON = Comparison()


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster source records transitively by match key, independent of source order and batching."""
    return clusters.identity_clusters(
        materialize(Workspace(spark, data_dir).records()), PATIENT
    )


def merge_duplicate_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge masters that share a match key, repoint their links, and return each stored master with its survivor."""
    workspace = Workspace(spark, data_dir)
    groups = upkeep.merge_duplicate_masters(PATIENT, workspace.state, workspace.store)
    links_per_group = (
        groups.join(count_links_per_master(workspace.state.links), "master_id", "left")
        .groupBy("survivor_id")
        .agg(F.expr("coalesce(sum(link_count), 0) AS link_count"))
    )
    return lookup_join(groups, links_per_group, ["survivor_id"]).select(
        "master_id",
        "survivor_id",
        "group_size",
        "link_count",
        *ATTRIBUTES,
        "last_modified_ts",
    )


def split_overmerged_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose splits for masters whose linked records form more than one connected component."""
    workspace = Workspace(spark, data_dir)
    return clusters.overmerged_masters(workspace.state, workspace.records(), PATIENT)


def similar_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate masters that exact matching misses because of typos."""
    return spelling.similar_masters(Workspace(spark, data_dir).state.master, PATIENT)


def fuzzy_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an existing master within a small edit distance for records that match no exact rule."""
    workspace = Workspace(spark, data_dir)
    return spelling.fuzzy_match_suggestions(
        workspace.records(), workspace.state.master, PATIENT
    )


def _compute_agreement_counts(workspace: Workspace) -> DataFrame:
    return agreement_counts(
        workspace.records(HOSPITAL.name), workspace.state.master, PATIENT, COMPARISON
    )


def match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-attribute match weights, estimated using national identifier agreement as the label."""
    workspace = Workspace(spark, data_dir)
    return workspace.store.publish(
        "match_weights",
        weights.match_weights(_compute_agreement_counts(workspace), COMPARISON),
    )


def unsupervised_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish an unsupervised match model, and return the match probability of each agreement pattern."""
    workspace = Workspace(spark, data_dir)
    counts = materialize(_compute_agreement_counts(workspace))
    parameters = workspace.store.publish(
        "unsupervised_model", weights.fit_unsupervised(counts, COMPARISON)
    )
    return weights.match_probabilities(counts, parameters, COMPARISON)


def learned_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the match model with every fifth patient held out for testing, and score all candidate pairs."""
    workspace = Workspace(spark, data_dir)
    is_holdout = F.expr("pmod(cast(uid AS bigint), 5) = 0")
    records = workspace.records(HOSPITAL.name)
    return scoring.train_match_model(
        records, workspace.state.master, PATIENT, is_holdout, workspace.store
    )


def probabilistic_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run resolution, using model scores to link or queue records with no exact match. Return the decision per uid."""
    workspace = Workspace(spark, data_dir)
    snapshot = scoring.run_scored_resolution(
        workspace.catalog, PATIENT, workspace.state, workspace.store
    )
    return snapshot.read(scoring.DECISIONS)
