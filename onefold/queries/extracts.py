"""Queries on the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.domains.patient import (
    FOREIGN_KEYS,
    HOSPITAL_EXTRACTS,
    PATIENT_EXTRACT,
    UNIQUE_KEYS,
)
from onefold.functions.frames import union_all
from onefold.operators import constraints, snapshot
from onefold.plans import extracts
from onefold.queries.workspace import Workspace
from onefold.reports.extracts import extract_lag
from onefold.sources import catalog

# Columns selected from each table for the current-row listing, in addition to id and last_modified.
LISTED_COLUMNS = {
    "patient": ("last_name AS label",),
    "appointment": (
        "patient_id AS parent_id",
        "clinician_name AS label",
        "actual_date",
    ),
    "assessment": ("appointment_id AS parent_id", "actual_date"),
    "assessment_type": ("assessment_type AS label",),
}


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the patient extract using the declared schema."""
    return catalog.read_extract(spark, data_dir, PATIENT_EXTRACT)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest extracted row for each patient id."""
    return snapshot.get_latest_snapshot(read_extract(spark, data_dir), PATIENT_EXTRACT)


def publish_current_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current-row views of the four hospital extracts and return a combined listing of their rows."""
    views = extracts.publish_current_views(
        Workspace(spark, data_dir).catalog, HOSPITAL_EXTRACTS
    )
    listing = union_all(
        view.selectExpr("id", *LISTED_COLUMNS[name], "last_modified").withColumn(
            "table_name", F.lit(name)
        )
        for name, view in views.items()
    )
    return listing.select(
        "table_name", "id", "parent_id", "label", "actual_date", "last_modified"
    )


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each patient's versions with validity periods (SCD Type 2), showing the input to any past run."""
    history = snapshot.build_version_history(
        read_extract(spark, data_dir), PATIENT_EXTRACT
    )
    return Workspace(spark, data_dir).store.publish("patient_history", history)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the null keys, duplicate keys and orphaned foreign keys found in the extracts and the link registry."""
    workspace = Workspace(spark, data_dir)
    violations = constraints.check_constraints(
        workspace.catalog.table, UNIQUE_KEYS, FOREIGN_KEYS
    )
    return workspace.store.publish("constraint_violations", violations)


def approx_extract_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the lag between a change and its extraction, per table and month."""
    source_catalog = Workspace(spark, data_dir).catalog
    return extract_lag(
        {
            name: source_catalog.table(name)
            for name in ("patient", "appointment", "assessment")
        }
    )
