"""Queries for individual matching steps, mostly run on clinic records and the stored masters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.domains.patient import (
    CLINIC,
    EMAIL_DOB,
    IDENTIFIER,
    NAME_DOB_POSTCODE,
    PATIENT,
)
from onefold.functions.frames import union_all
from onefold.operators import cascade, links, matching, numbering
from onefold.operators.joins import lookup_join
from onefold.queries.workspace import ATTRIBUTES, Workspace
from onefold.specs import RECORD_KEY, Rule


def _match(spark: SparkSession, data_dir: str, rule: Rule) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    matched = matching.match(workspace.records(), workspace.state.master, rule).filter(
        "master_id IS NOT NULL"
    )
    return matched.select(*RECORD_KEY, "last_modified_ts", *rule.key, "master_id")


def match_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records matched on national identifier, each with its lowest matching master id."""
    return _match(spark, data_dir, IDENTIFIER)


def match_name_dob_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records matched on name, date of birth and postcode, each with its lowest matching master id."""
    return _match(spark, data_dir, NAME_DOB_POSTCODE)


def match_email_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records matched on email and date of birth, each with its lowest matching master id."""
    return _match(spark, data_dir, EMAIL_DOB)


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest matching master id and the number of matching masters per source record and exact rule."""
    workspace = Workspace(spark, data_dir)
    return matching.match_rules(
        workspace.records(), workspace.state.master, PATIENT.rules
    )


def assign_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic links and their unmatched record counts after one pass on name, date of birth and postcode."""
    workspace = Workspace(spark, data_dir)
    batch = workspace.records(CLINIC.name)
    best_matches = matching.choose_masters(
        matching.match(batch, workspace.state.master, NAME_DOB_POSTCODE)
    )
    unmatched_counts = (
        matching.remove_matched(batch, best_matches)
        .groupBy("uid")
        .agg(F.count("*").alias("records_left"))
    )
    stored_links = workspace.state.links.filter(f"source_id = {CLINIC.id}")
    updated_links = links.assign_links(
        stored_links,
        best_matches.selectExpr(f"{CLINIC.id}L AS source_id", "*"),
        PATIENT,
    )
    match_status = union_all(
        [best_matches.selectExpr("uid", "true AS matched"), unmatched_counts]
    )
    return (
        lookup_join(updated_links, match_status, ["uid"], "left")
        .fillna({"matched": False, "records_left": 0})
        .selectExpr(
            "id AS link_id",
            "uid",
            "master_id",
            "last_modified_ts",
            "matched",
            "records_left",
        )
    )


def remove_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinic records remaining in the batch after one pass on national identifier."""
    workspace = Workspace(spark, data_dir)
    batch = workspace.records(CLINIC.name)
    best_matches = matching.choose_masters(
        matching.match(batch, workspace.state.master, IDENTIFIER)
    )
    return matching.remove_matched(batch, best_matches).select(
        "uid", "last_modified_ts", *ATTRIBUTES
    )


def apply_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masters updated with newer values from clinic records matched on email and date of birth."""
    workspace = Workspace(spark, data_dir)
    masters = matching.apply_survivorship(
        workspace.state.master, workspace.records(CLINIC.name), EMAIL_DOB, PATIENT
    )
    return masters.selectExpr(
        "id AS master_id", *ATTRIBUTES, "last_modified_ts", "updated"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id each source record would get in an empty registry, assigned in source and uid order."""
    record_keys = Workspace(spark, data_dir).records().select(*RECORD_KEY).distinct()
    keys_with_ids, _ = numbering.assign_ids(record_keys, RECORD_KEY)
    return keys_with_ids


def _seed_clinic_masters(spark: SparkSession, data_dir: str, *rules: Rule) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    batch = workspace.records(CLINIC.name)
    last_id = numbering.greatest_id(workspace.state.master)
    seeds = []
    for rule in rules:
        new_masters, last_id = matching.seed_masters(batch, rule, PATIENT, last_id)
        seeds.append(
            new_masters.withColumn("seed_no", F.lit(PATIENT.rules.index(rule) + 1))
        )
    return union_all(seeds).selectExpr(
        "id AS master_id", "seed_no", *ATTRIBUTES, "last_modified_ts"
    )


def seed_by_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed one master per national identifier from its latest clinic record."""
    return _seed_clinic_masters(spark, data_dir, IDENTIFIER)


def seed_by_name_dob_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed one master per name, date of birth and postcode from clinic records with no identifier."""
    return _seed_clinic_masters(spark, data_dir, NAME_DOB_POSTCODE)


def seed_by_email_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed one master per email and date of birth from clinic records whose other attributes are all null."""
    return _seed_clinic_masters(spark, data_dir, EMAIL_DOB)


def seed_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed masters with consecutive ids under every rule, treating all clinic records as unmatched."""
    return _seed_clinic_masters(spark, data_dir, *PATIENT.rules)


def resolve_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cascade on all clinic records and return each uid's matching step and final master."""
    workspace = Workspace(spark, data_dir)
    result = cascade.resolve_batch(
        workspace.records(CLINIC.name), workspace.state.master, PATIENT, "match:clinic"
    )
    uids = union_all(
        [
            result.assignments.drop("last_modified_ts"),
            result.unresolved.select("uid").distinct(),
        ]
    )
    masters = result.master.selectExpr(
        "id AS master_id", *ATTRIBUTES, "last_modified_ts AS master_ts"
    )
    resolved = lookup_join(uids, masters, ["master_id"], "left")
    return resolved.select("uid", "step_no", "master_id", *ATTRIBUTES, "master_ts")
