"""Care activity reports per person (master) rather than per source record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onefold.execution import materialize
from onefold.operators.groups import add_group_sequence
from onefold.operators.joins import find_hot_keys, lookup_join
from onefold.operators.links import resolved_links
from onefold.operators.resolution import State
from onefold.specs import RECORD_KEY, Source

APPOINTMENT_HELD = "actual_date IS NOT NULL AND cancelled IS NOT TRUE"


def with_master_id(
    df: DataFrame, uid_column: str, source: Source, state: State
) -> DataFrame:
    """Add ``master_id`` by looking up ``uid_column``; it is null if the source record has no existing master."""
    links_df = resolved_links(
        state.links.filter(f"source_id = {source.id}"), state.master
    )
    keyed_df = df.withColumn("_uid", F.col(uid_column).cast("string"))
    return lookup_join(
        keyed_df, links_df.selectExpr("uid AS _uid", "master_id"), ["_uid"], "left"
    ).drop("_uid")


def appointment_events(appointments: DataFrame, source: Source) -> DataFrame:
    """Return a timeline event for each current appointment that took place."""
    return appointments.filter(f"id IS NOT NULL AND {APPOINTMENT_HELD}").selectExpr(
        f"{source.id}L AS source_id",
        "cast(patient_id AS string) AS uid",
        "actual_date AS event_date",
        "'appointment' AS kind",
        "cast(id AS string) AS ref",
    )


def episode_events(episodes: DataFrame, source: Source) -> DataFrame:
    """Return admission and discharge timeline events, deduplicated by client, date and kind."""
    return (
        episodes.selectExpr(
            f"{source.id}L AS source_id",
            "client_id AS uid",
            "stack(2, admitted_on, 'admission', discharged_on, 'discharge') AS (event_date, kind)",
            "client_id AS ref",
        )
        .filter("event_date IS NOT NULL")
        .distinct()
    )


def master_timeline(events: DataFrame, state: State) -> DataFrame:
    """Sequence each master's events, adding a 1-based ``event_no`` and ``gap_days`` since the previous event."""
    order_by = ["event_date", "kind", "ref"]
    linked_df = lookup_join(
        events, resolved_links(state.links, state.master), RECORD_KEY
    )
    linked_df = materialize(linked_df.select("master_id", *order_by))
    hot_keys = find_hot_keys(linked_df, ["master_id"])
    return add_group_sequence(
        linked_df, ["master_id"], order_by, hot=hot_keys, previous=["event_date"]
    ).selectExpr(
        "master_id",
        "position AS event_no",
        *order_by,
        "datediff(event_date, previous.event_date) AS gap_days",
    )


def monthly_distinct_patients(
    appointments: DataFrame, source: Source, state: State
) -> DataFrame:
    """Count the distinct patients seen each month, by master and by source patient id (inflated by duplicates).

    Appointments are pre-aggregated to one row per patient and month, so frequent visits cannot skew later groups.
    """
    per_patient_df = (
        appointments.filter(APPOINTMENT_HELD)
        .groupBy(F.trunc("actual_date", "month").alias("month_start"), "patient_id")
        .agg(F.count("*").alias("appointments"))
    )
    per_master_df = (
        with_master_id(per_patient_df, "patient_id", source, state)
        .groupBy("month_start", "master_id")
        .agg(
            F.sum("appointments").alias("appointments"),
            F.count("patient_id").alias("patients"),
        )
        .withColumn(
            "first_month", F.min("month_start").over(Window.partitionBy("master_id"))
        )
    )
    return per_master_df.groupBy("month_start").agg(
        F.expr("sum(appointments) AS appointment_count"),
        F.expr("sum(patients) AS source_patients"),
        F.expr("count(master_id) AS master_count"),
        F.expr(
            "count(master_id) FILTER (WHERE month_start = first_month) AS first_time_masters"
        ),
        F.expr("sum(if(master_id IS NULL, appointments, 0)) AS unlinked_appointments"),
    )
