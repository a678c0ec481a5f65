"""Audit queries for a resolution run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.domains.patient import PATIENT
from onefold.execution import materialize
from onefold.operators.resolution import DomainRun, State, resolve_sources
from onefold.queries.workspace import Workspace
from onefold.reports import runs
from onefold.sources.state import state_table_changes


def _run_patient_resolution(workspace: Workspace) -> DomainRun:
    return resolve_sources(workspace.catalog, PATIENT, workspace.state)


def master_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a run's attribute-level master change feed in the same commit as its state."""
    workspace = Workspace(spark, data_dir)
    run = _run_patient_resolution(workspace)
    new_state = State(materialize(run.after.master), run.after.links)
    feed = runs.master_change_feed(run.before.master, new_state.master, PATIENT)
    return workspace.store.commit(
        {**state_table_changes(new_state, PATIENT), "master_changes": feed}
    ).read("master_changes")


def link_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source records that a run reassigned to another master."""
    return runs.link_moves(_run_patient_resolution(Workspace(spark, data_dir)))


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source changes that a run skipped because they are at or before the watermark."""
    return runs.missed_changes(_run_patient_resolution(Workspace(spark, data_dir)))


def match_step_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's match statistics per source and cascade step."""
    return runs.match_step_yield(
        _run_patient_resolution(Workspace(spark, data_dir)), PATIENT
    )


def unresolved_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the links that a run leaves unresolved, with the reason and the missing attributes."""
    workspace = Workspace(spark, data_dir)
    run = _run_patient_resolution(workspace)
    return workspace.store.publish(
        "worklist", runs.unresolved_worklist(run.after.links, run.records, PATIENT)
    )


def rebuild_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mapping from stored master ids to those of a full rebuild, showing splits and merges."""
    workspace = Workspace(spark, data_dir)
    rebuild_run = resolve_sources(
        workspace.catalog, PATIENT, State.empty(spark, PATIENT)
    )
    return workspace.store.publish(
        "id_map", runs.rebuild_id_map(workspace.state.links, rebuild_run.assignments)
    )
