"""Queries that return data with PII masked."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.domains.patient import HOSPITAL, PATIENT
from onefold.functions.frames import union_all
from onefold.operators import masking
from onefold.operators.masking import MaskPolicy, Reader
from onefold.plans.sharing import export_activity, publish_masked_master
from onefold.queries.workspace import ATTRIBUTES, Workspace
from onefold.reports import profiles

READERS = {
    "ordinary": Reader(),
    "admin": Reader("admin"),
    "engineer": Reader("engineer"),
    "session_loader": Reader(session_roles=("loader",)),
}


def _mask_clients(
    spark: SparkSession, data_dir: str, tags: Mapping[str, str]
) -> DataFrame:
    clients = Workspace(spark, data_dir).catalog.table("clinic_client")
    return masking.masked_view(clients.select("client_id", *tags), tags)


def mask_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic clients with post code and email address fully masked."""
    return _mask_clients(spark, data_dir, {"post_code": "DEFAULT", "email": "DEFAULT"})


def mask_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic clients with names and post code masked except for their initials."""
    tags = dict.fromkeys(("forename", "surname", "post_code"), "DEFAULT_INITIAL")
    return _mask_clients(spark, data_dir, tags)


def mask_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic clients with the national identifier fully masked."""
    return _mask_clients(spark, data_dir, {"nnn": "DEFAULT_NHSNUMBER"})


def mask_keep_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic clients with the national identifier masked, preserving its length and first and last digits."""
    return _mask_clients(spark, data_dir, {"nnn": "DEFAULT_KEEPLENGTH"})


def mask_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic clients with birth, admission and discharge dates masked."""
    tags = dict.fromkeys(("dob", "admitted_on", "discharged_on"), "DEFAULT_DATE")
    return _mask_clients(spark, data_dir, tags)


def mask_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic clients with the last-modified timestamp masked."""
    return _mask_clients(spark, data_dir, {"lmd": "DEFAULT_DATE"})


def masked_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full master table, masked by its column tags for an unprivileged reader."""
    return masking.masked_view(Workspace(spark, data_dir).state.master)


def masked_master_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masters for an unprivileged reader under both policies for tags with no masking rule."""
    master = Workspace(spark, data_dir).state.master
    views = []
    for setting in ("pass", "mask"):
        policy = MaskPolicy(unknown_tags=setting)
        view = publish_masked_master(
            master, PATIENT, f"patient_master_{setting}_unknown", policy=policy
        )
        views.append(view.withColumn("unknown_tags", F.lit(setting)))
    columns = (
        "unknown_tags",
        "id",
        *ATTRIBUTES,
        "treatment_start_date",
        "last_modified_ts",
    )
    return union_all(views).select(*columns)


def masked_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current patients masked for each of four readers. Each column type has its own exempt roles."""
    tags = dict.fromkeys(
        ("email_address", "nhs_number", "date_of_birth", "last_modified"), "DEFAULT"
    )
    patients = (
        Workspace(spark, data_dir).catalog.view("view_patient").select("id", *tags)
    )
    return union_all(
        masking.masked_view(patients, tags, reader=reader).select(
            F.lit(name).alias("reader"), "*"
        )
        for name, reader in READERS.items()
    )


def masked_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export appointments for an external reader, keyed by master and with PII masked."""
    workspace = Workspace(spark, data_dir)
    return export_activity(
        workspace.catalog.view("view_appointment"),
        HOSPITAL,
        workspace.state,
        workspace.store,
    )


def masked_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure re-identification risk (k-anonymity) from masters' initials and partially masked national identifiers."""
    tags = dict.fromkeys(("first_name", "last_name", "post_code"), "DEFAULT_INITIAL")
    master = Workspace(spark, data_dir).state.master
    return profiles.masked_uniqueness(
        master, {**tags, "nhs_number": "DEFAULT_KEEPLENGTH"}
    )
