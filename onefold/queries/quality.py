"""Data quality queries for the sources, match keys and stored links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.domains.patient import PATIENT
from onefold.plans.extracts import update_key_sketches
from onefold.queries.workspace import CARE_SOURCES, Workspace
from onefold.reports import keys, profiles, sketches, state


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded, placeholder and over-length values in each source's matching attributes."""
    return profiles.source_profile(Workspace(spark, data_dir).records(), PATIENT)


def hot_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each match key to reveal placeholders that cause false matches."""
    workspace = Workspace(spark, data_dir)
    return keys.hot_match_keys(workspace.records(), workspace.state.master, PATIENT)


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source records that match multiple masters."""
    workspace = Workspace(spark, data_dir)
    return keys.ambiguous_matches(workspace.records(), workspace.state.master, PATIENT)


def cleaned_match_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches that would be gained or lost by normalizing case and whitespace and removing placeholders."""
    workspace = Workspace(spark, data_dir)
    return keys.cleaned_match_gain(workspace.records(), workspace.state.master, PATIENT)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each match key, per source and overall, for sizing a load."""
    return sketches.estimate_key_counts(
        sketches.key_sketches(Workspace(spark, data_dir).records(), PATIENT)
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many match key values each pair of sources shares, using stored sketches."""
    workspace = Workspace(spark, data_dir)
    return sketches.estimate_overlap(
        update_key_sketches(workspace.catalog, PATIENT, workspace.store)
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count masters, and masters with duplicate records, for each combination of sources."""
    return state.source_overlap(Workspace(spark, data_dir).state)


def orphaned_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links and masters that no longer have a source record."""
    workspace = Workspace(spark, data_dir)
    return state.orphaned_state(workspace.state, workspace.records())


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masters whose linked records have conflicting national identifiers."""
    workspace = Workspace(spark, data_dir)
    return state.identifier_conflicts(
        workspace.state, workspace.records(*CARE_SOURCES), PATIENT, "nhs_number"
    )


def linkage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise precision and recall of the stored links, using the national identifier as ground truth."""
    workspace = Workspace(spark, data_dir)
    return state.linkage_quality(
        workspace.state, workspace.records(*CARE_SOURCES), PATIENT, "nhs_number"
    )


def attribute_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supporting source record and the number of conflicting records for each master value."""
    workspace = Workspace(spark, data_dir)
    return state.attribute_lineage(workspace.state, workspace.records(), PATIENT)
