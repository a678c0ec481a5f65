"""Queries that derive master columns from related tables, using the stored links and masters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from onefold.domains.patient import CLINIC, HOSPITAL, PATIENT, PATIENT_WITH_LEGAL_HOLD
from onefold.execution import make_temp_path, materialize
from onefold.functions.frames import union_all
from onefold.operators import metadata
from onefold.plans import erasure, retirement, upkeep
from onefold.plans import metadata as metadata_jobs
from onefold.queries.workspace import Workspace
from onefold.sources.state import MASTER
from onefold.specs import RECORD_KEY

CARE_DATES = ("treatment_start_date", "latest_discharge_date")
COUNT_NAMES = {
    "view_appointment$patient_id": "appointment_rows",
    "view_assessment$appointment_id": "assessment_rows",
    "kind$id": "type_rows",
}


def _per_source(workspace: Workspace) -> list[DataFrame]:
    return [
        metadata.source_metadata(workspace.catalog, source, workspace.state)
        for source in PATIENT.metadata_sources
    ]


def entity_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current hospital patients that are linked to a master, with their master and link ids."""
    workspace = Workspace(spark, data_dir)
    spine = metadata.build_entity_spine(
        workspace.state, workspace.catalog.root(HOSPITAL), HOSPITAL
    )
    return spine.selectExpr("pm.id AS master_id", "pl.id AS link_id", "root.*")


def join_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join linked hospital patients to their appointments, assessments and assessment types."""
    workspace = Workspace(spark, data_dir)
    spine = metadata.build_entity_spine(
        workspace.state, workspace.catalog.root(HOSPITAL), HOSPITAL
    )
    return metadata.select_joined(
        spine,
        workspace.catalog,
        HOSPITAL,
        "pl.master_id",
        "pl.uid",
        "view_appointment.id AS appointment_id",
        "view_appointment.actual_date AS appointment_date",
        "view_assessment.id AS assessment_id",
        "view_assessment.actual_date AS assessment_date",
        "kind.id AS type_id",
        "kind.assessment_type AS type_name",
    )


def source_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each source's calculated fields per linked record."""
    workspace = Workspace(spark, data_dir)
    tables = metadata_jobs.write_source_metadata(
        workspace.catalog, PATIENT, workspace.state, workspace.store
    )
    return union_all(tables).select(*RECORD_KEY, "master_id", *PATIENT.rollups)


def edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish row counts per linked patient for each edge of the hospital's join graph."""
    workspace = Workspace(spark, data_dir)
    counts = metadata_jobs.write_edge_counts(
        workspace.catalog, PATIENT, workspace.state, workspace.store, HOSPITAL.name
    )
    return counts.withColumnsRenamed(COUNT_NAMES).select(
        *RECORD_KEY, "master_id", *COUNT_NAMES.values()
    )


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each source's care dates and edge counts over all its linked records, without writing output."""
    workspace = Workspace(spark, data_dir)
    totals = union_all(
        metadata.compute_source_totals(
            workspace.catalog,
            source,
            workspace.state,
            {n: source.calculations[n] for n in CARE_DATES},
        )
        for source in PATIENT.metadata_sources
    )
    return totals.withColumnsRenamed(COUNT_NAMES)


def rollup_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metadata fields and count linked records per master and source."""
    rollups = (
        metadata.rollup_metadata(table, PATIENT)
        for table in _per_source(Workspace(spark, data_dir))
    )
    return union_all(rollups).select(
        "master_id", "source_id", *PATIENT.rollups, "link_count"
    )


def union_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the metadata view would contain after a refresh, without writing output."""
    return metadata.union_metadata(_per_source(Workspace(spark, data_dir)), PATIENT)


def refresh_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-source metadata tables and read their rollup view."""
    workspace = Workspace(spark, data_dir)
    return metadata_jobs.refresh_metadata(
        workspace.catalog, PATIENT, workspace.state, workspace.store
    )


def combine_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each master's metadata across all sources instead of applying source precedence."""
    return metadata.combine_metadata(_per_source(Workspace(spark, data_dir)), PATIENT)


def apply_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metadata back to the masters and return it with the id of the source that supplied it."""
    workspace = Workspace(spark, data_dir)
    preferred_metadata = materialize(
        metadata.leading_metadata(_per_source(workspace), PATIENT)
    )
    master = metadata_jobs.write_back_metadata(
        preferred_metadata, PATIENT, workspace.state, workspace.store
    )
    metadata_sources = preferred_metadata.selectExpr(
        "master_id AS id", "source_id AS metadata_source_id"
    )
    return master.join(metadata_sources, "id", "left").selectExpr(
        "id AS master_id", *PATIENT.rollups, "metadata_source_id", "last_modified_ts"
    )


def retention_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate each master's age at treatment start, retention category, retention dates and legal hold flag."""
    workspace = Workspace(spark, data_dir)
    return upkeep.schedule_retention(
        workspace.catalog, PATIENT_WITH_LEGAL_HOLD, workspace.state, workspace.store
    ).selectExpr(
        "id AS master_id",
        "age_at_treatment_start",
        "category",
        "adult_retention_date",
        "child_retention_date",
        "legal_hold",
    )


def purge_expired(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Purge masters past retention, publish the state, and return those purged or kept under legal hold."""
    workspace = Workspace(spark, data_dir)
    return upkeep.purge_expired(
        workspace.catalog,
        PATIENT_WITH_LEGAL_HOLD,
        workspace.state,
        workspace.store,
        run_date,
    )


def erase_purged_sources(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Purge expired masters, copy the sources without their rows, and return erased row counts per id."""
    workspace = Workspace(spark, data_dir)
    new_inputs_dir = make_temp_path(spark, "inputs")
    return erasure.purge_and_erase(
        workspace.catalog,
        PATIENT_WITH_LEGAL_HOLD,
        workspace.state,
        workspace.store,
        new_inputs_dir,
        run_date,
    )


def retire_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire the clinic source and return each master's action (kept, held, rebuilt or deleted) and final values."""
    workspace = Workspace(spark, data_dir)
    actions = retirement.retire_source(
        workspace.catalog,
        PATIENT_WITH_LEGAL_HOLD,
        CLINIC.name,
        workspace.state,
        workspace.store,
    )
    master = (
        workspace.store.snapshot().read(MASTER).withColumnRenamed("id", "master_id")
    )
    return actions.join(master, "master_id", "left").select(
        "master_id",
        "action",
        *PATIENT.record_values,
        *CARE_DATES,
        "links_removed",
        "links_left",
    )
