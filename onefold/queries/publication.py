"""Queries that read a domain through its published views."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from onefold.domains import PATIENT
from onefold.execution import make_temp_path
from onefold.operators.masking import MaskPolicy
from onefold.plans import daily, publication
from onefold.queries.masking import READERS
from onefold.queries.workspace import Workspace
from onefold.sources.state import publish_state

# A downstream consumer query that references only the published views.
PUBLISHED_MASTERS = """
    WITH links AS (SELECT master_id AS id, count(*) AS link_count FROM patient_domain.links GROUP BY master_id),
    activity AS (SELECT master_id AS id, count(*) AS appointments FROM patient_domain.activity GROUP BY master_id),
    metadata AS (
        SELECT master_id AS id, count(*) AS metadata_rows, min(treatment_start_date) AS first_treatment_date
        FROM patient_domain.metadata GROUP BY master_id)
    SELECT id AS master_id, master.nhs_number, master.last_modified_ts AS master_ts,
        masked.nhs_number AS masked_nhs_number, masked.last_name AS masked_last_name, masked.dob AS masked_dob,
        coalesce(link_count, 0) AS link_count, coalesce(metadata_rows, 0) AS metadata_rows,
        coalesce(appointments, 0) AS shared_appointments, first_treatment_date
    FROM patient_domain.master JOIN patient_domain.masked_master AS masked USING (id)
    LEFT JOIN links USING (id) LEFT JOIN metadata USING (id) LEFT JOIN activity USING (id)
"""


def publish_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored state, republish the same views after a daily run, and query masters from a new session."""
    workspace = Workspace(spark, data_dir)
    publish_state(workspace.store, workspace.state, PATIENT)
    publication.publish_domain(workspace.catalog, PATIENT, workspace.store)
    daily.run_domain(spark, PATIENT, data_dir, workspace.output, previous=data_dir)
    publication.publish_domain(workspace.catalog, PATIENT, workspace.store)
    return spark.newSession().sql(PUBLISHED_MASTERS)


def publish_reader_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish views for four reader types and return their rows before and after a daily run and stricter masking."""
    workspace = Workspace(spark, data_dir)
    reader_session = spark.newSession()
    results_path = make_temp_path(spark, "seen")

    def snapshot_views(stage_no: int, views: dict[str, str]) -> None:
        columns = ", ".join(("id AS master_id", *PATIENT.record_values))
        selects = (
            f"SELECT {stage_no} AS stage_no, '{reader}' AS reader, {columns} FROM {views[reader]}"
            for reader in views
        )
        reader_session.sql(" UNION ALL ".join(selects)).write.mode("append").parquet(
            results_path
        )

    publish_state(workspace.store, workspace.state, PATIENT)
    views = publication.publish_reader_views(workspace.store, PATIENT, READERS)
    snapshot_views(1, views)

    daily.run_domain(spark, PATIENT, data_dir, workspace.output, previous=data_dir)
    stricter_policy = MaskPolicy(number=replace(MaskPolicy().number, roles=()))
    tags = {"last_name": "DEFAULT_INITIAL", "last_modified_ts": "DEFAULT"}
    publication.publish_reader_views(
        workspace.store, PATIENT, READERS, stricter_policy, tags
    )
    snapshot_views(2, views)
    return spark.read.parquet(results_path)
