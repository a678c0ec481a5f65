"""Compute metadata: master columns derived from each source's related tables.

A source's calculations are evaluated per linked record, rolled up per master, and written to the master table.
Expressions can reference the root view as ``root``, the link as ``pl``, its master as ``pm``, and each joined view.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import run_concurrently
from onefold.functions.analysis import ExpressionUsage, analyze_expression
from onefold.functions.frames import first_per_key, quoted, union_all
from onefold.operators.fanout import (
    count_joined_rows,
    get_counted_view,
    get_join_key_type,
    get_join_path,
    get_fanout_edges,
    has_sibling_edges,
)
from onefold.operators.joins import (
    find_hot_keys,
    join_children,
    lookup_join,
    skew_join_condition,
    update_from,
)
from onefold.operators.links import resolved_links
from onefold.operators.migration import migrate_master
from onefold.operators.resolution import State
from onefold.operators.staging import uid_column
from onefold.sources.catalog import Catalog
from onefold.specs import ROOT, ConfigError, Domain, Edge, Source

RECORD_GRAIN = {
    "master_id": "pl.master_id",
    "source_id": "pl.source_id",
    "uid": "pl.uid",
}

HotKeys = Mapping[Edge, DataFrame | None]


def build_entity_spine(state: State, root_df: DataFrame, source: Source) -> DataFrame:
    """Join a source's root rows to their links and masters, dropping rows without a master."""
    links = state.links.filter(f"source_id = {source.id}")
    join_condition = skew_join_condition("pl.uid", "_uid")
    if dict(root_df.dtypes).get(source.uid) == "bigint":
        # Join on the numeric uid to reuse the partitioning or bucketing of the deduplicated snapshot.
        links = links.filter("string(try_cast(uid AS bigint)) = uid")
        join_condition = F.expr(
            f"try_cast(pl.uid AS bigint) = {ROOT}.{quoted(source.uid)}"
        )
    return (
        links.alias("pl")
        .join(state.master.alias("pm"), skew_join_condition("pl.master_id", "pm.id"))
        .join(
            root_df.withColumn("_uid", uid_column(source)).alias(ROOT), join_condition
        )
        .drop("_uid")
    )


def hot_edge_keys(catalog: Catalog, source: Source) -> HotKeys:
    """Find the hot join keys (those with very many child rows) for each edge that can fan out."""

    def find_for_edge(edge: Edge) -> DataFrame | None:
        join_key = f"cast({edge.column} AS {get_join_key_type(catalog, source, edge)})"
        return find_hot_keys(catalog.table(edge.view), [join_key])

    edges = get_fanout_edges(catalog, source.joins)
    hot_keys = run_concurrently(
        catalog.spark, *(partial(find_for_edge, edge) for edge in edges)
    )
    return dict(zip(edges, hot_keys, strict=True))


def join_graph(
    spine: DataFrame,
    catalog: Catalog,
    source: Source,
    hot: HotKeys | None = None,
    edges: Sequence[Edge] | None = None,
) -> DataFrame:
    """Left join the source's related views to its root rows along ``edges`` (default: all). Rows may fan out.

    All columns of an extract are shuffled because any of them can determine the latest version.
    See :func:`select_joined` for column pruning.
    """
    hot = hot_edge_keys(catalog, source) if hot is None else hot
    joined_df = spine
    for edge in source.joins if edges is None else edges:
        child_df = catalog.view(edge.view)
        key_type = get_join_key_type(catalog, source, edge)
        salt_columns = catalog.describe(edge.view).key or child_df.columns
        joined_df = join_children(
            joined_df,
            child_df.alias(edge.name),
            f"cast({edge.parent}.{edge.parent_column} AS {key_type})",
            f"cast({edge.name}.{edge.column} AS {key_type})",
            hot=hot.get(edge),
            spread_by=[f"{edge.name}.{quoted(column)}" for column in salt_columns],
        )
    return joined_df


def select_joined(
    spine: DataFrame, catalog: Catalog, source: Source, *expressions: str
) -> DataFrame:
    """Evaluate SQL expressions over :func:`join_graph`, pruning unused columns before the shuffles."""
    usages = analyze_usages(
        spine, catalog, source, dict(zip(expressions, expressions, strict=True))
    )
    pruned_catalog, hot = _prepare_join_inputs(catalog, source, usages.values())
    return join_graph(spine, pruned_catalog, source, hot).selectExpr(*expressions)


def analyze_usages(
    spine: DataFrame, catalog: Catalog, source: Source, calculations: Mapping[str, str]
) -> dict[str, ExpressionUsage]:
    """Use Spark's analyzer to determine how each calculation uses the joined rows, without reading data."""
    catalog.open(source.views.values())
    schema_df = spine
    for edge in source.joins:
        table = catalog.describe(edge.view)
        child_df = catalog.table(edge.view).drop(
            *([table.arrival] if table.key else [])
        )
        schema_df = schema_df.join(child_df.alias(edge.name), F.lit(False), "left")
    return {
        name: analyze_expression(schema_df, sql) for name, sql in calculations.items()
    }


def evaluate_calculations(
    joined_df: DataFrame,
    grain: Mapping[str, str],
    calculations: Mapping[str, str],
    usages: Mapping[str, ExpressionUsage] | None = None,
) -> DataFrame:
    """Evaluate calculations per ``grain``. Non-aggregate calculations become additional grouping keys."""
    group_keys = [F.expr(sql).alias(name) for name, sql in grain.items()]
    aggregates = [F.count("*").alias("_rows")]
    for name, sql in calculations.items():
        usage = usages[name] if usages else analyze_expression(joined_df, sql)
        (aggregates if usage.aggregates else group_keys).append(F.expr(sql).alias(name))
    return (
        joined_df.groupBy(*group_keys)
        .agg(*aggregates)
        .select(*map(quoted, (*grain, *calculations)))
    )


def build_edge_count_exprs(source: Source) -> dict[str, str]:
    """Build one expression per edge, named ``<view>$<column>``, that counts the joined rows it matched."""
    return {
        f"{edge.name}${edge.column}": f"count({edge.name}.{edge.column})"
        for edge in source.joins
    }


def get_required_columns(
    catalog: Catalog, source: Source, view: str, usages: Iterable[ExpressionUsage]
) -> list[str]:
    """Return the columns of a joined view that are join keys or are referenced by a calculation."""
    referenced = {column for usage in usages for column in usage.columns}
    for edge in source.joins:
        referenced |= {
            (edge.parent.lower(), edge.parent_column.lower()),
            (edge.name.lower(), edge.column.lower()),
        }
    aliases = [alias.lower() for alias, name in source.views.items() if name == view]
    return [
        name
        for name in catalog.table(view).columns
        if any((alias, name.lower()) in referenced for alias in aliases)
    ]


def narrowed(
    catalog: Catalog, source: Source, usages: Iterable[ExpressionUsage]
) -> Catalog:
    """Return the catalog with each joined view pruned to the columns from :func:`get_required_columns`."""
    usages, view_names = list(usages), sorted({edge.view for edge in source.joins})
    loaders = (
        partial(catalog.view, name, get_required_columns(catalog, source, name, usages))
        for name in view_names
    )
    return catalog.with_views(
        dict(zip(view_names, run_concurrently(catalog.spark, *loaders), strict=True))
    )


def _prepare_join_inputs(
    catalog: Catalog, source: Source, usages: Iterable[ExpressionUsage]
) -> tuple[Catalog, HotKeys]:
    """Run column pruning (:func:`narrowed`) and skew detection (:func:`hot_edge_keys`) concurrently."""
    pruned_catalog, hot = run_concurrently(
        catalog.spark,
        partial(narrowed, catalog, source, usages),
        partial(hot_edge_keys, catalog, source),
    )
    return pruned_catalog, hot


def source_metadata(
    catalog: Catalog,
    source: Source,
    state: State,
    calculations: Mapping[str, str] | None = None,
) -> DataFrame:
    """Evaluate ``calculations`` (default: the source's) per ``master_id``, ``source_id`` and ``uid``.

    The result is always equivalent to evaluating the full join graph, but the cross product of sibling edges is
    avoided where possible: simple counts are computed from per-key sums, and duplicate-insensitive aggregates, such as
    ``max`` or distinct aggregates, join only the edges they reference.
    """
    calculations = source.calculations if calculations is None else calculations
    return _join_and_evaluate(
        build_entity_spine(state, catalog.root(source), source),
        catalog,
        source,
        RECORD_GRAIN,
        calculations,
    )


def reads_only_source(source: Source, usage: ExpressionUsage) -> bool:
    """Return whether a calculation is non-volatile and references only the source's own views."""
    return not usage.is_volatile and usage.aliases <= set(map(str.lower, source.views))


def record_metadata(
    catalog: Catalog, source: Source, calculations: Mapping[str, str]
) -> DataFrame:
    """Evaluate calculations per ``uid``, including unlinked uids. Each must satisfy :func:`reads_only_source`."""
    records = (
        catalog.root(source)
        .alias(ROOT)
        .withColumn("_uid", uid_column(source))
        .filter("_uid IS NOT NULL")
    )
    return _join_and_evaluate(records, catalog, source, {"uid": "_uid"}, calculations)


def linked_metadata(uid_metadata: DataFrame, source: Source, state: State) -> DataFrame:
    """Join :func:`record_metadata` output to the source's resolved links.

    The result matches :func:`source_metadata`, except that duplicate links or masters count only once.
    """
    links = resolved_links(
        state.links.filter(f"source_id = {source.id}"), state.master
    ).distinct()
    return links.join(uid_metadata, "uid").select(
        *map(quoted, dict.fromkeys((*RECORD_GRAIN, *uid_metadata.columns)))
    )


def _join_and_evaluate(
    spine: DataFrame,
    catalog: Catalog,
    source: Source,
    grain: Mapping[str, str],
    calculations: Mapping[str, str],
) -> DataFrame:
    usages = analyze_usages(spine, catalog, source, calculations)
    if calculations and all(
        get_counted_view(source, sql) for sql in calculations.values()
    ):
        return count_joined_rows(
            spine,
            narrowed(catalog, source, usages.values()),
            source,
            grain,
            calculations,
        )

    catalog, hot = _prepare_join_inputs(catalog, source, usages.values())
    grouping_usages = [usage for usage in usages.values() if not usage.aggregates]
    groups_by_children = any(
        get_join_path(source, usage.aliases) for usage in grouping_usages
    )
    if (
        has_sibling_edges(catalog, source)
        and len(grouping_usages) < len(usages)
        and not groups_by_children
    ):
        return _evaluate_by_branch(
            spine, catalog, source, hot, grain, calculations, usages
        )

    # Records with the same join key, such as a shared name, match the same child rows. If the calculations
    # need no other record columns, evaluate them once per distinct key instead of once per record-child pair.
    join_columns = list(
        dict.fromkeys(
            edge.parent_column for edge in source.joins if edge.parent == ROOT
        )
    )
    if (
        grain
        and join_columns
        and source.uid not in join_columns
        and catalog.has_one_row_per_uid(source)
    ):
        key_grain = {
            "_shared": f"struct({', '.join(f'{ROOT}.{column}' for column in join_columns)})"
        }
        joined_df = join_graph(
            catalog.root(source).select(*join_columns).distinct().alias(ROOT),
            catalog,
            source,
            hot,
        )
        with suppress(AnalysisException):
            key_metadata = evaluate_calculations(
                joined_df, key_grain, calculations, usages
            )
            records = spine.selectExpr(
                *(f"{sql} AS {name}" for name, sql in {**grain, **key_grain}.items())
            )
            return lookup_join(records, key_metadata, ["_shared"]).drop("_shared")

    return evaluate_calculations(
        join_graph(spine, catalog, source, hot), grain, calculations, usages
    )


def _evaluate_by_branch(
    spine: DataFrame,
    catalog: Catalog,
    source: Source,
    hot: HotKeys,
    grain: Mapping[str, str],
    calculations: Mapping[str, str],
    usages: Mapping[str, ExpressionUsage],
) -> DataFrame:
    """Evaluate each aggregate over only the edges that affect it, then merge the results into one row per group."""
    aggregates = {
        name: sql for name, sql in calculations.items() if usages[name].aggregates
    }
    group_keys = {
        **grain,
        **{name: sql for name, sql in calculations.items() if name not in aggregates},
    }
    count_exprs, branches = {}, defaultdict(dict)
    for name, sql in aggregates.items():
        edges = (
            source.joins
            if usages[name].counts_repeats
            else get_join_path(source, usages[name].aliases)
        )
        (count_exprs if get_counted_view(source, sql) else branches[edges])[name] = sql

    results = (
        [count_joined_rows(spine, catalog, source, group_keys, count_exprs)]
        if count_exprs
        else []
    )
    for edges, exprs in branches.items():
        results.append(
            evaluate_calculations(
                join_graph(spine, catalog, source, hot, edges),
                group_keys,
                exprs,
                usages,
            )
        )
    merge_exprs = (
        F.first(quoted(name), ignorenulls=True).alias(name) for name in aggregates
    )
    return (
        union_all(results)
        .groupBy(*map(quoted, group_keys))
        .agg(*merge_exprs)
        .select(*map(quoted, (*grain, *calculations)))
    )


def compute_metadata_for_sources(
    catalog: Catalog, sources: Iterable[Source], state: State
) -> list[DataFrame]:
    """Run :func:`source_metadata` for multiple sources concurrently."""
    return run_concurrently(
        catalog.spark,
        *(partial(source_metadata, catalog, source, state) for source in sources),
    )


def compute_edge_counts(catalog: Catalog, source: Source, state: State) -> DataFrame:
    """Count the joined rows each edge matches per linked record, to help validate the join configuration."""
    return source_metadata(catalog, source, state, build_edge_count_exprs(source))


def compute_source_totals(
    catalog: Catalog,
    source: Source,
    state: State,
    calculations: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute a preview of ``joined_rows``, the calculations and the edge counts across all linked records."""
    calculations = source.calculations if calculations is None else calculations
    total_exprs = {
        "joined_rows": "count(*)",
        **calculations,
        **build_edge_count_exprs(source),
    }
    spine = build_entity_spine(state, catalog.root(source), source)
    return _join_and_evaluate(spine, catalog, source, {}, total_exprs).selectExpr(
        f"{source.id}L AS source_id", "*"
    )


def rollup_metadata(
    metadata_df: DataFrame, domain: Domain, *, across_sources: bool = False
) -> DataFrame:
    """Aggregate record-level fields using each field's configured rollup method.

    Groups by master and source, or by master alone if ``across_sources`` is set. ``link_count`` is the number of
    input rows in a group, and ``source_count`` is the number of distinct sources.
    """
    rollup_exprs = [
        F.call_function(method, F.col(name)).alias(name)
        for name, method in domain.rollups.items()
        if name in metadata_df.columns
    ]
    count_exprs = (
        F.count("*").alias("link_count"),
        F.expr("bigint(size(collect_set(source_id))) AS source_count"),
    )
    grain = ["master_id"] if across_sources else ["master_id", "source_id"]
    return metadata_df.groupBy(*grain).agg(*rollup_exprs, *count_exprs)


def union_metadata(
    per_source: Iterable[DataFrame], domain: Domain, fields: Sequence[str] | None = None
) -> DataFrame:
    """Union and deduplicate the rollups of all sources, returning at most one row per master and source.

    Fields missing from a source are null. If ``fields`` is given, only those fields are included.
    """
    rollups = union_all(rollup_metadata(df, domain) for df in per_source)
    selected_fields = (
        domain.rollups
        if fields is None
        else [name for name in fields if name in rollups.columns]
    )
    return rollups.select("master_id", *selected_fields).distinct()


def combine_metadata(per_source: Iterable[DataFrame], domain: Domain) -> DataFrame:
    """Roll up the records of all sources into one row per master."""
    return rollup_metadata(union_all(per_source), domain, across_sources=True)


def leading_metadata(per_source: Iterable[DataFrame], domain: Domain) -> DataFrame:
    """Return the full rollup row, including nulls, from each master's highest-priority source."""
    rollups = union_all(rollup_metadata(df, domain) for df in per_source)
    ids_by_priority = ", ".join(f"{source.id}L" for source in domain.sources)
    return first_per_key(
        rollups, ["master_id"], [f"array_position(array({ids_by_priority}), source_id)"]
    )


def apply_metadata(
    master: DataFrame,
    metadata_df: DataFrame,
    domain: Domain,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite every metadata field, even with nulls, for masters that have a row in ``metadata_df``.

    If ``run_time`` is given, it is written to their ``metadata_last_modified_ts``. All other masters and
    columns are unchanged.
    """
    missing_fields = [
        name for name in domain.rollups if name not in metadata_df.columns
    ]
    if missing_fields:
        raise ConfigError(f"fields that no source calculates: {missing_fields}")
    cast_columns = [
        F.col(c.name).cast(c.data_type)
        for c in domain.derived
        if c.name in domain.rollups
    ]
    updates = with_metadata_timestamp(
        metadata_df.select(F.col("master_id").alias("id"), *cast_columns), run_time
    )
    return migrate_master(update_from(master, updates, ["id"]), domain)


def with_metadata_timestamp(df: DataFrame, run_time: datetime | None) -> DataFrame:
    """Set ``metadata_last_modified_ts`` to ``run_time``, or return ``df`` unchanged if ``run_time`` is None."""
    if run_time is None:
        return df
    return df.withColumn(
        "metadata_last_modified_ts", F.lit(run_time.isoformat()).cast("timestamp_ntz")
    )
