"""Queries for each step from source rows to a staged batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.domains.patient import HOSPITAL, PATIENT
from onefold.execution import materialize
from onefold.functions.frames import union_all
from onefold.operators import links, staging
from onefold.plans.resolution import register_links
from onefold.queries.workspace import ATTRIBUTES, Workspace
from onefold.specs import RECORD_KEY

RECORD_COLUMNS = (*RECORD_KEY, "last_modified_ts", *ATTRIBUTES)


def conform_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the hospital's current patients to the record schema and flag those eligible for a new link."""
    return staging.conform_source(
        Workspace(spark, data_dir).catalog.root(HOSPITAL), HOSPITAL, PATIENT
    )


def conform_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the three patient sources to a common schema."""
    return Workspace(spark, data_dir).records().select(*RECORD_COLUMNS)


def discover_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links to insert for new, eligible source records, with their ids and audit labels."""
    workspace = Workspace(spark, data_dir)
    return links.discover_links(
        workspace.state.links, workspace.records(), PATIENT
    ).drop("action")


def refresh_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored links, updating the timestamp and audit label where the source record has changed."""
    workspace = Workspace(spark, data_dir)
    return links.refresh_links(
        workspace.state.links, workspace.records(), PATIENT
    ).drop("action")


def create_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed records into the link registry and publish it."""
    workspace = Workspace(spark, data_dir)
    published_df = register_links(
        workspace.catalog, PATIENT, workspace.state.links, workspace.store
    )
    return published_df.selectExpr(
        *RECORD_KEY, "id AS link_id", "master_id", "last_modified_ts", "action"
    )


def source_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's watermark. Records modified after it count as changed."""
    state = Workspace(spark, data_dir).state
    return staging.compute_source_watermarks(state.master, state.links, PATIENT.sources)


def select_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from all sources that are unresolved or changed since the watermark, with their link ids."""
    workspace = Workspace(spark, data_dir)
    records_df = materialize(workspace.records())
    registry_df = links.create_links(workspace.state.links, records_df, PATIENT)
    watermarks_df = F.broadcast(
        source_watermark(spark, data_dir)
    )  # Safe to broadcast: one row per source.
    is_changed = F.expr("last_modified_ts > watermark")
    staged_df = staging.select_changed(
        records_df, registry_df.join(watermarks_df, "source_id"), is_changed
    )
    return staged_df.select("link_id", *RECORD_COLUMNS)


def drop_unmatchable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from all sources, staged or not, that meet their source's requirements for matching."""
    workspace = Workspace(spark, data_dir)
    valid_dfs = (
        staging.split_unmatchable(workspace.records(source.name), source)[0]
        for source in PATIENT.sources
    )
    return union_all(valid_dfs).select(*RECORD_COLUMNS)


def stage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's new and changed records, flagging unmatchable ones as rejected."""
    staged_df = materialize(select_changed(spark, data_dir))
    flagged_dfs = []
    for source in PATIENT.sources:
        valid_df, rejected_df = staging.split_unmatchable(
            staged_df.filter(f"source_id = {source.id}"), source
        )
        flagged_dfs += [
            valid_df.withColumn("rejected", F.lit(False)),
            rejected_df.withColumn("rejected", F.lit(True)),
        ]
    return union_all(flagged_dfs).select(*RECORD_COLUMNS, "rejected")
