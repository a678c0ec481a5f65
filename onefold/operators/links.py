"""The link registry: one row per source record, referencing its master once resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import run_concurrently, materialize
from onefold.operators.joins import lookup_join, update_from
from onefold.operators.numbering import assign_ids, greatest_id
from onefold.specs import LINK_COLUMNS, RECORD_KEY, Domain

IS_NEW_RECORD = "id IS NULL AND admitted"
IS_STALE_LINK = "source_ts > last_modified_ts"


def _audit_label_expr(step: str, domain: Domain) -> str:
    """Build an expression for the ``<step>:<source name>`` label that records what last modified a link."""
    when_clauses = " ".join(
        f"WHEN {source.id} THEN '{step}:{source.name}'" for source in domain.sources
    )
    return f"CASE source_id {when_clauses} END"


def _join_records_to_links(records: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each uid's latest timestamp, overall and among admitted records, and left-join its link."""
    per_uid = records.groupBy(*RECORD_KEY).agg(
        F.expr("max(last_modified_ts) AS source_ts"),
        F.expr("max(if(admitted, last_modified_ts, NULL)) AS admitted_ts"),
        F.expr("max(admitted) AS admitted"),
    )
    return per_uid.join(links, list(RECORD_KEY), "left")


def _build_new_links(joined: DataFrame, domain: Domain, max_id: int) -> DataFrame:
    new_records = joined.filter(IS_NEW_RECORD).select(*RECORD_KEY, "admitted_ts")
    numbered, _ = assign_ids(new_records, RECORD_KEY, after=max_id)
    return numbered.selectExpr(
        "id",
        "cast(NULL AS bigint) AS master_id",
        *RECORD_KEY,
        "admitted_ts AS last_modified_ts",
        f"{_audit_label_expr('links', domain)} AS last_modified_by",
        "'inserted' AS action",
    )


def _advance_link_timestamps(stale_links: DataFrame, domain: Domain) -> DataFrame:
    return stale_links.selectExpr(
        "id",
        "master_id",
        *RECORD_KEY,
        "source_ts AS last_modified_ts",
        f"{_audit_label_expr('links', domain)} AS last_modified_by",
        "'advanced' AS action",
    )


def discover_links(links: DataFrame, records: DataFrame, domain: Domain) -> DataFrame:
    """Create an unresolved link for each admitted uid that does not have one.

    Ids continue from the maximum stored id, ordered by source and uid.
    """
    return _build_new_links(
        _join_records_to_links(records, links), domain, greatest_id(links)
    )


def find_stale_links(links: DataFrame, records: DataFrame) -> DataFrame:
    """Return links whose source records are strictly newer, with the latest record timestamp as ``source_ts``."""
    return _join_records_to_links(records, links).filter(IS_STALE_LINK)


def refresh_links(links: DataFrame, records: DataFrame, domain: Domain) -> DataFrame:
    """Return the stored links, advancing each to its latest record timestamp if that is strictly newer.

    The ``admitted`` flag is ignored, and a null timestamp on either side leaves the link unchanged. Links with
    a null uid reference no record and are dropped.
    """
    return apply_link_changes(
        links, _advance_link_timestamps(find_stale_links(links, records), domain)
    )


def link_changes(
    links: DataFrame,
    records: DataFrame,
    domain: Domain,
    *,
    last_id: int | None = None,
    awaits_time: str = "false",
) -> DataFrame:
    """Return only the links that :func:`discover_links` would insert and :func:`refresh_links` would update.

    Both come from a single materialized join. Their ``action`` is ``inserted`` or ``advanced``.

    Args:
        last_id: The maximum id in use; required if ``links`` is only a subset of the registry.
        awaits_time: Predicate selecting links whose null timestamp should be filled from the source.
    """
    is_changed = f"({IS_NEW_RECORD}) OR id IS NOT NULL AND coalesce({IS_STALE_LINK}, source_ts IS NOT NULL AND {awaits_time})"
    changed, max_id = run_concurrently(
        links.sparkSession,
        lambda: materialize(_join_records_to_links(records, links).filter(is_changed)),
        lambda: greatest_id(links) if last_id is None else last_id,
    )
    return _advance_link_timestamps(
        changed.filter("id IS NOT NULL"), domain
    ).unionByName(_build_new_links(changed, domain, max_id))


def mark_links_kept(links: DataFrame) -> DataFrame:
    """Return the stored links that have a non-null uid, with ``action`` set to ``kept``."""
    return links.filter("uid IS NOT NULL").selectExpr(*LINK_COLUMNS, "'kept' AS action")


def apply_link_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert :func:`link_changes` into the registry; each ``action`` is ``inserted``, ``advanced`` or ``kept``."""
    return (
        mark_links_kept(links)
        .join(changes, list(RECORD_KEY), "left_anti")
        .select(*changes.columns)
        .union(changes)
    )


def create_links(links: DataFrame, records: DataFrame, domain: Domain) -> DataFrame:
    """Return the full registry with new links inserted and stale links advanced, as recorded in ``action``."""
    return apply_link_changes(links, link_changes(links, records, domain))


def assign_links(links: DataFrame, assignments: DataFrame, domain: Domain) -> DataFrame:
    """Update links with their assigned master id and timestamp.

    The update is unconditional: a link may be reassigned to another master, and its timestamp may decrease.
    """
    changes = assignments.selectExpr(
        *RECORD_KEY,
        "master_id",
        "last_modified_ts",
        f"{_audit_label_expr('match', domain)} AS last_modified_by",
    )
    return update_from(links.select(*LINK_COLUMNS), changes, RECORD_KEY)


def resolved_links(links: DataFrame, master: DataFrame) -> DataFrame:
    """Return ``source_id``, ``uid`` and ``master_id`` for links that reference an existing master."""
    master_ids = master.selectExpr("id AS master_id")
    return lookup_join(
        links.select(*RECORD_KEY, "master_id"), master_ids, ["master_id"], "left_semi"
    )


def count_links_per_master(links: DataFrame) -> DataFrame:
    """Return the ``link_count`` for each ``master_id`` with at least one link."""
    return (
        links.filter("master_id IS NOT NULL")
        .groupBy("master_id")
        .agg(F.expr("count(*) AS link_count"))
    )
