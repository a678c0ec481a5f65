"""Queries on care activity per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.domains.patient import CLINIC, HOSPITAL
from onefold.queries.workspace import Workspace
from onefold.reports import activity


def master_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master's timeline of appointments, admissions and discharges across all its source records."""
    workspace = Workspace(spark, data_dir)
    appointments = activity.appointment_events(
        workspace.catalog.view("view_appointment"), HOSPITAL
    )
    episodes = activity.episode_events(workspace.catalog.root(CLINIC), CLINIC)
    return activity.master_timeline(appointments.unionByName(episodes), workspace.state)


def monthly_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients seen per month, both by master id and by source id (inflated by duplicates)."""
    workspace = Workspace(spark, data_dir)
    return activity.monthly_distinct_patients(
        workspace.catalog.view("view_appointment"), HOSPITAL, workspace.state
    )
