"""Queries that run end-to-end jobs and read back their published output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.domains import EMPLOYEE, PATIENT, find_domain
from onefold.domains.employee import HR
from onefold.domains.patient import LEGACY_MASTER, PORTAL
from onefold.functions.frames import create_literal_df, union_all
from onefold.operators.links import count_links_per_master
from onefold.operators.numbering import greatest_id
from onefold.operators.resolution import Changes, State
from onefold.plans import daily, resolution, upkeep
from onefold.plans.daily import RunOptions
from onefold.queries.workspace import ATTRIBUTES, CARE_SOURCES, Workspace
from onefold.reports.state import link_summary
from onefold.sources.state import LINKS, MASTER, read_published_state
from onefold.specs import RECORD_KEY

LINK_AND_MASTER = ("master_id", "link_ts", *ATTRIBUTES, "master_ts")
REPLAY_CUTOFFS = (datetime(2024, 5, 1), datetime(2024, 9, 1), None)


def _add_link_counts(master: DataFrame, links: DataFrame) -> DataFrame:
    joined_df = master.withColumnRenamed("id", "master_id").join(
        count_links_per_master(links), "master_id", "left"
    )
    return joined_df.fillna(0, "link_count")


def migrate_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy 13-column master table to the current 20-column schema and publish it."""
    workspace = Workspace(spark, data_dir)
    return upkeep.migrate_master_table(
        workspace.catalog.table(LEGACY_MASTER.name), PATIENT, workspace.store
    )


def daily_patient_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from the stored state and return each master with its metadata and link count."""
    published = daily.run_domain(
        spark, PATIENT, data_dir, Workspace(spark, data_dir).output, previous=data_dir
    )
    return _add_link_counts(published.read(MASTER), published.read(LINKS)).select(
        "master_id",
        *ATTRIBUTES,
        "last_modified_ts",
        "last_modified_by",
        *PATIENT.rollups,
        "link_count",
    )


def run_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from the stored state and return the link registry with ids and audit labels."""
    output_dir = Workspace(spark, data_dir).output
    return daily.run_domain(
        spark, PATIENT, data_dir, output_dir, previous=data_dir
    ).read(LINKS)


def initial_patient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load with no previous state and return each source record's link with its master."""
    published = daily.run_domain(
        spark, PATIENT, data_dir, Workspace(spark, data_dir).output
    )
    date_columns = ("treatment_start_date", "latest_discharge_date")
    linked_df = read_published_state(published, PATIENT).links_with_masters()
    return linked_df.select(
        *RECORD_KEY, "master_id", *ATTRIBUTES, "master_ts", *date_columns
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the daily job between its two sources, resume it, rerun it, and return the published links."""
    workspace = Workspace(spark, data_dir)
    for stop_after in ("resolve:hospital", None, None):
        daily.run_domain(
            spark,
            PATIENT,
            data_dir,
            workspace.output,
            data_dir,
            RunOptions(stop_after=stop_after),
        )
    linked_df = read_published_state(
        workspace.store.snapshot(), PATIENT
    ).links_with_masters()
    return linked_df.select(
        *RECORD_KEY,
        "master_id",
        "link_ts",
        "nhs_number",
        "master_ts",
        "treatment_start_date",
    )


def run_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from the config tables and unpivot each master's attributes and rollups as strings."""
    output_dir = Workspace(spark, data_dir).output
    domain, published = daily.run_from_config(
        spark, PATIENT.id, data_dir, output_dir, previous=data_dir
    )
    string_columns = [
        F.col(name).cast("string")
        for name in (*domain.attribute_names, *domain.rollups)
    ]
    masters_df = published.read(MASTER).select(
        F.col("id").alias("master_id"), *string_columns
    )
    return masters_df.unpivot("master_id", None, "field_name", "field_value")


def run_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial patient and employee loads in one call and return link and master counts per source."""
    published = daily.run_domains(
        spark, ["patient", "employee"], data_dir, Workspace(spark, data_dir).output
    )
    return union_all(
        link_summary(tables.read(LINKS), find_domain(name))
        for name, tables in published.items()
    )


def resolve_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve new and changed records from the enabled sources and return every link with its master."""
    workspace = Workspace(spark, data_dir)
    run = resolution.run_resolution(
        workspace.catalog, PATIENT, workspace.state, workspace.store
    )
    return run.after.links_with_masters().select(*RECORD_KEY, *LINK_AND_MASTER)


def resolve_changed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve with per-link change detection, which catches changes a watermark misses, and flag staged links."""
    workspace = Workspace(spark, data_dir)
    run = resolution.run_resolution(
        workspace.catalog, PATIENT, workspace.state, workspace.store, Changes.LINKS
    )
    staged_df = union_all(
        result.staged.selectExpr("link_id", "true AS staged") for result in run.sources
    ).distinct()
    flagged_df = (
        run.after.links_with_masters()
        .join(staged_df, "link_id", "left")
        .fillna(False, "staged")
    )
    return flagged_df.select(*RECORD_KEY, "staged", *LINK_AND_MASTER)


def onboard_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard the portal source and return each account's outcome: existing master, new master or unmatched."""
    workspace = Workspace(spark, data_dir)
    run = resolution.onboard_source(
        workspace.catalog, PATIENT, PORTAL.name, workspace.state, workspace.store
    )
    outcomes_df = run.assignments.selectExpr(
        "uid",
        f"if(master_id > {greatest_id(workspace.state.master)}, 'new', 'existing') AS outcome",
    )
    return (
        run.after.links_with_masters()
        .filter(f"source_id = {PORTAL.id}")
        .join(outcomes_df, "uid", "left")
        .fillna("unmatched", "outcome")
        .select("uid", "outcome", "master_id", *ATTRIBUTES, "master_ts")
    )


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical extracts in three incremental runs and return a snapshot of the masters after each."""
    workspace = Workspace(spark, data_dir)
    states = resolution.replay_runs(
        workspace.catalog, PATIENT.only(*CARE_SOURCES), REPLAY_CUTOFFS, workspace.store
    )
    return union_all(
        _add_link_counts(state.master, state.links).select(
            F.lit(run_no).alias("run_no"),
            "master_id",
            *ATTRIBUTES,
            "last_modified_ts",
            "link_count",
        )
        for run_no, state in enumerate(states, start=1)
    )


def resolve_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun on the same input until no more records link, and return each link with the run that resolved it."""
    workspace = Workspace(spark, data_dir)
    domain = PATIENT.only(*CARE_SOURCES)
    state, first_resolved_df = resolution.resolve_until_stable(
        workspace.catalog, domain, State.empty(spark, domain), workspace.store
    )
    linked_df = state.links_with_masters().join(
        first_resolved_df, list(RECORD_KEY), "left"
    )
    return linked_df.select(
        *RECORD_KEY, "master_id", "resolved_in_run", "nhs_number", "master_ts"
    )


def resolve_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run resolution for the employee domain and return each source record's link with its master."""
    workspace = Workspace(spark, data_dir, EMPLOYEE)
    run = resolution.run_resolution(
        workspace.catalog, EMPLOYEE, State.empty(spark, EMPLOYEE), workspace.store
    )
    systems = [(source.id, source.name) for source in EMPLOYEE.sources]
    return (
        run.after.links_with_masters()
        .join(
            F.broadcast(
                create_literal_df(
                    spark, systems, "source_id bigint, system_name string"
                )
            ),
            "source_id",
        )
        .select(
            "system_name", "uid", "master_id", *EMPLOYEE.attribute_names, "master_ts"
        )
    )


def employee_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee master's HR record count and last appointment date, joined on clinician name."""
    published = daily.run_domain(
        spark, EMPLOYEE, data_dir, Workspace(spark, data_dir).output
    )
    hr_links_df = published.read(LINKS).filter(f"source_id = {HR.id}")
    masters_df = _add_link_counts(published.read(MASTER), hr_links_df)
    return masters_df.selectExpr(
        "master_id", "link_count AS hr_records", "last_appointment_date"
    )
