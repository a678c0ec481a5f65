"""Reports on the changes a resolution run made and the records it skipped or left unresolved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onefold.execution import materialize
from onefold.functions.frames import create_literal_df, union_all
from onefold.operators.cascade import build_cascade_steps
from onefold.operators.joins import lookup_join
from onefold.operators.links import count_links_per_master
from onefold.operators.numbering import greatest_id
from onefold.operators.resolution import DomainRun
from onefold.sources.state import LINKS, MASTER, metadata_table
from onefold.sources.store import Snapshot
from onefold.specs import RECORD_KEY, Domain, lacks_every_key


def master_change_feed(
    before: DataFrame, after: DataFrame, domain: Domain
) -> DataFrame:
    """Diff two snapshots of the master table, returning one row per changed attribute with values cast to strings.

    ``change_type`` is ``insert`` for a new master, whose old values are treated as null, and ``update`` otherwise.
    """
    stack_args = ", ".join(
        f"'{name}', cast(old.{name} AS string), cast(new.{name} AS string)"
        for name in domain.attribute_names
    )
    return (
        after.alias("new")
        .join(before.alias("old"), F.expr("new.id = old.id"), "left")
        .selectExpr(
            "new.id AS master_id",
            "if(old.id IS NULL, 'insert', 'update') AS change_type",
            f"stack({len(domain.attributes)}, {stack_args}) AS (attribute_name, old_value, new_value)",
            "new.last_modified_ts AS master_ts",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "master_id",
            "attribute_name",
            "change_type",
            "old_value",
            "new_value",
            "master_ts",
        )
    )


def value_changes(
    before: DataFrame,
    after: DataFrame,
    key_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Diff two snapshots of a table, returning one row per changed value with values cast to strings.

    The table must be unique on ``key_columns``, whose values are joined with colons to form ``row_key``.
    ``change_type`` is ``insert``, ``update`` or ``delete``. A missing row is treated as all nulls, and comparisons
    are null-safe.
    """
    row_key = F.concat_ws(
        ":", *(F.col(name).cast("string") for name in key_columns)
    ).alias("row_key")
    values = F.struct(*(F.col(name).cast("string").alias(name) for name in columns))
    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in columns)
    return (
        before.select(row_key, values.alias("old"))
        .join(after.select(row_key, values.alias("new")), "row_key", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "row_key",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select("row_key", "column_name", "change_type", "old_value", "new_value")
    )


def state_changes(before: Snapshot, after: Snapshot, domain: Domain) -> DataFrame:
    """Return the :func:`value_changes` between two runs, by ``table_name``: ``master``, ``links`` or ``metadata``."""
    diff_specs = {
        MASTER: ([MASTER], ("id",), (*domain.record_values, *domain.rollups)),
        LINKS: ([LINKS], RECORD_KEY, ("master_id", "last_modified_ts")),
        "metadata": (
            list(map(metadata_table, domain.metadata_sources)),
            RECORD_KEY,
            ("master_id", *domain.rollups),
        ),
    }
    changes = []
    for label, (table_names, key, columns) in diff_specs.items():
        if table_names:
            old_df, new_df = (
                union_all(map(snapshot.read, table_names))
                for snapshot in (before, after)
            )
            changes.append(
                value_changes(old_df, new_df, key, columns).select(
                    F.lit(label).alias("table_name"), "*"
                )
            )
    return union_all(changes)


def link_moves(run: DomainRun) -> DataFrame:
    """Return links that the run reassigned to another master, so data keyed by the old master can be migrated.

    ``old_links_left`` is 0 if the old master has no remaining links.
    """
    previous_links = run.before.links.selectExpr(
        *RECORD_KEY, "master_id AS old_master_id"
    )
    reassigned_links = (
        run.assignments.selectExpr(*RECORD_KEY, "master_id AS new_master_id")
        .join(previous_links, list(RECORD_KEY))
        .filter("old_master_id != new_master_id")
    )
    remaining_counts = count_links_per_master(run.after.links).withColumnRenamed(
        "master_id", "old_master_id"
    )
    return lookup_join(
        reassigned_links, remaining_counts, ["old_master_id"], "left"
    ).selectExpr(
        *RECORD_KEY,
        "old_master_id",
        "new_master_id",
        f"new_master_id > {greatest_id(run.before.master)} AS to_new_master",
        "coalesce(link_count, 0) AS old_links_left",
    )


def missed_changes(run: DomainRun) -> DataFrame:
    """Return resolved links that the run skipped because their record changed at or before the watermark."""
    watermarks = create_literal_df(
        run.changed_links.sparkSession,
        [(source_run.source.id, source_run.watermark) for source_run in run.sources],
        "source_id bigint, watermark timestamp_ntz",
    )
    previous_links = run.before.links.selectExpr("id", "last_modified_ts AS stored_ts")
    return (
        run.changed_links.filter("action = 'advanced' AND master_id IS NOT NULL")
        .join(F.broadcast(watermarks), "source_id")
        .filter("last_modified_ts <= watermark")
        .join(previous_links, "id")
        .selectExpr(
            *RECORD_KEY,
            "master_id",
            "stored_ts",
            "last_modified_ts AS source_ts",
            "watermark",
        )
    )


def match_step_yield(run: DomainRun, domain: Domain) -> DataFrame:
    """Count uids linked, masters updated and created, and uids remaining per resolved source and cascade step."""
    steps = build_cascade_steps(domain.rules)
    unresolved_step_no = len(steps) + 1
    is_seed = (
        f"step_no IN ({', '.join(str(step.number) for step in steps if step.is_seed)})"
    )
    source_steps = [
        (source_run.source.id, step.number)
        for source_run in run.sources
        for step in steps
    ]
    events = [
        create_literal_df(
            run.changed_links.sparkSession,
            source_steps,
            "source_id bigint, step_no int",
        )
    ]
    for source_run in run.sources:
        source_id_expr = f"{source_run.source.id}L AS source_id"
        resolution = source_run.resolution
        unresolved_uids = resolution.unresolved.select("uid").distinct()
        events += [
            resolution.assignments.selectExpr(
                source_id_expr, "step_no", "'uid' AS subject"
            ),
            unresolved_uids.selectExpr(
                source_id_expr, f"{unresolved_step_no} AS step_no", "'uid' AS subject"
            ),
            resolution.versions.selectExpr(
                source_id_expr, "step_no", "'master' AS subject"
            ),
        ]
    later_steps = (
        Window.partitionBy("source_id")
        .orderBy("step_no")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    return (
        union_all(events)
        .groupBy("source_id", "step_no")
        .agg(
            F.expr("count_if(subject = 'uid') AS uids_linked"),
            F.expr(
                f"count_if(subject = 'master' AND NOT {is_seed}) AS masters_updated"
            ),
            F.expr(f"count_if(subject = 'master' AND {is_seed}) AS masters_founded"),
        )
        .withColumn(
            "uids_left", F.coalesce(F.sum("uids_linked").over(later_steps), F.lit(0))
        )
        .filter(f"step_no < {unresolved_step_no}")
    )


def unresolved_worklist(
    links: DataFrame, records: DataFrame, domain: Domain
) -> DataFrame:
    """Return each unresolved link with its ``reason`` and the attributes that are null in all of its records.

    The reasons, in order of precedence, are ``no_record``, ``disabled`` (the source is disabled), ``unmatchable`` (no
    record has a complete match key) and ``no_seed`` (no key matches, and it is not eligible to create a master).
    """
    missing_attributes = (
        F.when(F.count(name) == 0, name) for name in domain.attribute_names
    )
    uid_stats = records.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("record_count"),
        F.bool_and(F.expr(lacks_every_key(domain.rules))).alias("keyless"),
        F.concat_ws(",", *missing_attributes).alias("missing_attributes"),
    )
    reason = (
        F.when(F.isnull("record_count"), "no_record")
        .when(
            ~F.col("source_id").isin([source.id for source in domain.enabled_sources]),
            "disabled",
        )
        .when(F.col("keyless"), "unmatchable")
        .otherwise("no_seed")
    )
    return (
        links.filter("master_id IS NULL")
        .join(uid_stats, list(RECORD_KEY), "left")
        .select(
            *RECORD_KEY, reason.alias("reason"), "record_count", "missing_attributes"
        )
        .fillna(0, "record_count")
    )


def rebuild_id_map(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Map old master ids to the new ids they share links with, for migrating data after a full rebuild.

    ``relation`` is ``same``, ``split``, ``merged`` or ``mixed``. ``is_successor`` flags the new id that received
    the most links from an old id, with ties broken by lowest id.
    """
    old_df = old_links.filter("master_id IS NOT NULL").selectExpr(
        *RECORD_KEY, "master_id AS old_master_id"
    )
    new_df = new_links.filter("master_id IS NOT NULL").selectExpr(
        *RECORD_KEY, "master_id AS new_master_id"
    )
    id_pairs = materialize(
        old_df.join(new_df, list(RECORD_KEY))
        .groupBy("old_master_id", "new_master_id")
        .agg(F.count("*").alias("shared_links"))
    )
    old_stats = id_pairs.groupBy("old_master_id").agg(
        F.expr("count(*) > 1 AS was_split"),
        F.expr(
            "min_by(new_master_id, struct(-shared_links, new_master_id)) AS successor"
        ),
    )
    new_stats = id_pairs.groupBy("new_master_id").agg(
        F.expr("count(*) > 1 AS was_merged")
    )
    return lookup_join(
        lookup_join(id_pairs, old_stats, ["old_master_id"]),
        new_stats,
        ["new_master_id"],
    ).selectExpr(
        "old_master_id",
        "new_master_id",
        "shared_links",
        "if(was_split, if(was_merged, 'mixed', 'split'), if(was_merged, 'merged', 'same')) AS relation",
        "new_master_id = successor AS is_successor",
    )
