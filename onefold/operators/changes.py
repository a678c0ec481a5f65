"""Incrementally recompute metadata for the records affected by a change.

Calculations are arbitrary SQL, and a new row version retracts the previous version's contribution, so results cannot
be updated by applying deltas. Instead, changed rows are traced back through the join graph to their root records, and
those records are recomputed from their related rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.execution import run_concurrently, materialize, materialize_with_metrics
from onefold.functions.frames import quoted, union_all
from onefold.operators.fanout import get_join_key_type
from onefold.operators.joins import broadcast_within_budget, row_size_expr
from onefold.operators.metadata import (
    get_required_columns,
    build_entity_spine,
    source_metadata,
    analyze_usages,
)
from onefold.operators.picking import KeyFilter
from onefold.operators.resolution import State
from onefold.operators.staging import uid_column
from onefold.sources.catalog import Catalog, filter_to_source
from onefold.sources.store import Change, Upsert
from onefold.specs import ROOT, Source

# Above this fraction of a source's records, prefiltering its views costs more than it saves.
MAX_INCREMENTAL_FRACTION = 0.1

# Maps a view name to the rows added to or removed from that view.
ChangedRowsProvider = Callable[[str], Sequence[DataFrame]]


def filter_current_rows(
    catalog: Catalog,
    view: str,
    key_col: Column,
    key_filter: KeyFilter,
    columns: Collection[str],
) -> DataFrame:
    """Filter a view's current rows on ``key_col``. For an extract, only keys with a matching version are shuffled."""
    versions = None
    if catalog.holds_old_versions(view):
        history = catalog.table(view)
        versions = KeyFilter(
            key_filter.pick(history, key_col).select(*catalog.describe(view).key)
        ).pick(history)
    return key_filter.pick(catalog.view(view, columns, versions), key_col)


def find_affected_uids(
    catalog: Catalog, source: Source, get_changed_rows: ChangedRowsProvider
) -> list[DataFrame]:
    """Find the ``uid`` of each record that joins to a changed row by traversing the join graph back to the root.

    Superseded rows count as changed, so moving a child to another parent affects both parents.
    """
    affected = {
        name: list(get_changed_rows(view)) for name, view in source.views.items()
    }
    for edge in reversed(source.joins):
        if affected[edge.name]:
            view, key_type = source.views[edge.parent], get_join_key_type(
                catalog, source, edge
            )
            join_keys = _values(
                union_all(df.select(edge.column) for df in affected[edge.name]),
                edge.column,
                key_type,
            )
            columns = (
                catalog.table(view).columns
                if edge.parent == ROOT
                else get_required_columns(catalog, source, view, ())
            )
            parent_key = F.col(edge.parent_column).cast(key_type)
            affected[edge.parent].append(
                filter_current_rows(catalog, view, parent_key, join_keys, columns)
            )
    return [
        filter_to_source(df, source).select(uid_column(source).alias("uid"))
        for df in affected[ROOT]
    ]


def find_stale_uids(
    table: DataFrame, catalog: Catalog, source: Source, state: State
) -> DataFrame:
    """Return each ``uid`` whose master id differs between a stored per-record table and the current links."""
    linked = build_entity_spine(state, catalog.root(source), source).selectExpr(
        "pl.uid", "pl.master_id AS linked_to"
    )
    joined = (
        table.select("uid", "master_id")
        .distinct()
        .join(linked.distinct(), "uid", "full")
    )
    return joined.filter("NOT master_id <=> linked_to").select("uid")


def metadata_of(
    uids: KeyFilter,
    catalog: Catalog,
    source: Source,
    state: State,
    calculations: Mapping[str, str],
) -> DataFrame:
    """Compute :func:`~onefold.operators.metadata.source_metadata` for the given uids only.

    For a small set of uids, the masters and views are prefiltered to the related rows, so large tables may be scanned
    but are never shuffled.
    """
    source_links = state.links.filter(f"source_id = {source.id}")
    state = replace(state, links=uids.pick(source_links, "uid"))
    if uids.are_listed or len(uids) <= MAX_INCREMENTAL_FRACTION * source_links.count():
        master_filter, views = run_concurrently(
            catalog.spark,
            partial(KeyFilter, state.links.select("master_id")),
            partial(_filter_views_by_uids, uids, catalog, source, state, calculations),
        )
        catalog = catalog.with_views(views)
        state = replace(state, master=master_filter.pick(state.master, "id"))
    return source_metadata(catalog, source, state, calculations)


def refresh_stale_metadata(
    table: DataFrame, catalog: Catalog, source: Source, state: State
) -> DataFrame:
    """Return a source's stored metadata, recomputing the rows identified by :func:`find_stale_uids`."""
    stale_uids = KeyFilter(find_stale_uids(table, catalog, source, state))
    if not stale_uids:
        return table
    return union_all(
        [
            stale_uids.omit(table),
            metadata_of(stale_uids, catalog, source, state, source.calculations),
        ]
    )


@dataclass(frozen=True)
class TableDiff:
    """The change to apply to a per-record table, and the ``master_id`` of each row it adds or removes."""

    change: Change
    master_ids: DataFrame


def compute_table_diff(
    table: DataFrame, new_df: DataFrame, uids: KeyFilter | None = None
) -> TableDiff:
    """Compare ``new_df`` with a stored table for the given uids, or for all uids by default.

    Only changed uids are upserted. If any of them no longer has rows, the whole table is overwritten instead.
    """
    stored = table if uids is None else uids.pick(table)
    sides = new_df.withColumn("_side", F.lit(1)), stored.withColumn("_side", F.lit(-1))
    deltas = materialize(
        union_all(sides)
        .groupBy(*map(quoted, new_df.columns))
        .agg(F.sum("_side").alias("_balance"))
    )
    per_uid = deltas.groupBy("uid").agg(
        F.expr("max(_balance != 0) AS differs"), F.expr("max(_balance) < 0 AS gone")
    )
    metric_exprs = {
        "gone": "count_if(gone)",
        "size": f"coalesce(sum({row_size_expr(['uid'])}), 0)",
    }
    changed_uids, metrics = materialize_with_metrics(
        per_uid.filter("differs"), metric_exprs
    )
    changed_uids = broadcast_within_budget(changed_uids.select("uid"), metrics["size"])

    def join_changed_uids(df: DataFrame, how: str) -> DataFrame:
        return df.join(changed_uids, "uid", how).select(*map(quoted, new_df.columns))

    updates = join_changed_uids(deltas.filter("_balance >= 0"), "left_semi")
    change = (
        updates.union(join_changed_uids(table, "left_anti"))
        if metrics["gone"]
        else Upsert(updates, ("uid",))
    )
    return TableDiff(change, deltas.filter("_balance != 0").select("master_id"))


def _filter_views_by_uids(
    uids: KeyFilter,
    catalog: Catalog,
    source: Source,
    state: State,
    calculations: Mapping[str, str],
) -> dict[str, DataFrame]:
    """The rows of each view that the uids reach. A view that is joined more than once is left out."""
    usages = analyze_usages(
        build_entity_spine(state, catalog.root(source), source),
        catalog,
        source,
        calculations,
    ).values()
    root = filter_current_rows(
        catalog,
        source.view,
        uid_column(source),
        uids,
        catalog.table(source.view).columns,
    )
    filtered = {ROOT: materialize(filter_to_source(root, source))}
    for edge in source.joins:
        key_type = get_join_key_type(catalog, source, edge)
        columns = get_required_columns(catalog, source, edge.view, usages)
        join_keys = _values(filtered[edge.parent], edge.parent_column, key_type)
        children = filter_current_rows(
            catalog, edge.view, F.col(edge.column).cast(key_type), join_keys, columns
        )
        filtered[edge.name] = materialize(children)
    view_names = list(source.views.values())
    return {
        view: filtered[name]
        for name, view in source.views.items()
        if view_names.count(view) == 1
    }


def _values(df: DataFrame, column: str, key_type: str) -> KeyFilter:
    return KeyFilter(df.select(F.col(column).cast(key_type).alias("value")).dropna())
