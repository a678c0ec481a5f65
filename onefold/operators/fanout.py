"""Count the rows of a join graph without materializing the join.

Sibling edges multiply row counts: a record with 10,000 visits and 10,000 letters yields 10^8 joined rows. To avoid
this, each view is pre-aggregated by join key, bottom-up, and each parent multiplies the totals of its edges. Every
join is then many-to-one, and hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.operators.joins import skew_join_condition
from onefold.sources.catalog import Catalog
from onefold.specs import ROOT, Edge, Source

SIMPLE_COUNT_PATTERN = re.compile(
    r"\s*count\(\s*(\*|(\w+)\.\w+)\s*\)\s*", re.IGNORECASE
)


def get_join_key_type(catalog: Catalog, source: Source, edge: Edge) -> str:
    """Return the type used to compare an edge's join columns: their shared type, or string if they differ."""
    [(_, parent_type)] = (
        catalog.table(source.views[edge.parent]).select(edge.parent_column).dtypes
    )
    [(_, child_type)] = catalog.table(edge.view).select(edge.column).dtypes
    return parent_type if parent_type == child_type else "string"


def get_fanout_edges(catalog: Catalog, edges: Iterable[Edge]) -> list[Edge]:
    """Return the edges that can match multiple rows per parent."""
    return [edge for edge in edges if catalog.describe(edge.view).key != (edge.column,)]


def get_join_path(source: Source, aliases: Iterable[str]) -> tuple[Edge, ...]:
    """Return the edges from the root to the views with the given aliases, in join order."""
    required_aliases = {alias.lower() for alias in aliases}
    edges = []
    for edge in reversed(source.joins):
        if edge.name.lower() in required_aliases:
            required_aliases.add(edge.parent.lower())
            edges.append(edge)
    return tuple(reversed(edges))


def has_sibling_edges(catalog: Catalog, source: Source) -> bool:
    """Return whether two fan-out edges are on separate branches, so that their row counts multiply."""
    fanout_edges = get_fanout_edges(catalog, source.joins)
    return bool(fanout_edges) and not set(fanout_edges) <= set(
        get_join_path(source, [fanout_edges[-1].name])
    )


def get_counted_view(source: Source, calculation: str) -> str | None:
    """Return the view counted by ``count(view.column)``, the root for ``count(*)``, or None for anything else."""
    count_match = SIMPLE_COUNT_PATTERN.fullmatch(calculation)
    return count_match and {name.lower(): name for name in source.views}.get(
        (count_match[2] or ROOT).lower()
    )


def count_joined_rows(
    spine: DataFrame,
    catalog: Catalog,
    source: Source,
    grain: Mapping[str, str],
    counts: Mapping[str, str],
) -> DataFrame:
    """Compute ``counts`` over the join graph, grouped by ``grain``. Each must resolve via :func:`get_counted_view`."""
    columns = {f"_count_{i}": sql for i, sql in enumerate(counts.values())}
    joined, totals = _join_edge_totals(spine, ROOT, catalog, source, columns)
    sums = (
        F.expr(f"coalesce(sum({totals[c]}), 0)").alias(name)
        for c, name in zip(columns, counts, strict=True)
    )
    return joined.groupBy(
        *(F.expr(sql).alias(name) for name, sql in grain.items())
    ).agg(*sums)


def _join_edge_totals(
    df: DataFrame,
    view: str,
    catalog: Catalog,
    source: Source,
    counts: Mapping[str, str],
) -> tuple[DataFrame, dict[str, str]]:
    """Join a view to its edges' totals; return the result and per-row expressions for ``_rows`` and the counts."""
    child_counts: dict[str, list[str]] = {}
    for edge in (edge for edge in source.joins if edge.parent == view):
        children, totals = _join_edge_totals(
            catalog.view(edge.view).alias(edge.name), edge.name, catalog, source, counts
        )
        key_type, name = get_join_key_type(catalog, source, edge), f"_below_{edge.name}"
        sums = F.struct(
            *(F.expr(f"sum({sql}) AS {total}") for total, sql in totals.items())
        ).alias(name)
        per_key = children.groupBy(
            F.expr(f"cast({edge.name}.{edge.column} AS {key_type}) AS {name}_key")
        ).agg(sums)
        df = df.join(
            per_key,
            skew_join_condition(
                f"cast({view}.{edge.parent_column} AS {key_type})", f"{name}_key"
            ),
            "left",
        )
        child_counts[name] = [total for total in totals if total != "_rows"]

    def scale_by_fanout(factor: str, exclude: str | None = None) -> str:
        return " * ".join(
            [
                factor,
                *(
                    f"coalesce({name}._rows, 1)"
                    for name in child_counts
                    if name != exclude
                ),
            ]
        )

    totals = {"_rows": scale_by_fanout("1L")}
    for total, sql in counts.items():
        if get_counted_view(source, sql) == view:
            column = SIMPLE_COUNT_PATTERN.fullmatch(sql)[1]
            totals[total] = scale_by_fanout(
                "1L" if column == "*" else f"bigint({column} IS NOT NULL)"
            )
    for name, count_columns in child_counts.items():
        totals |= {
            total: scale_by_fanout(f"coalesce({name}.{total}, 0)", exclude=name)
            for total in count_columns
        }
    return df, totals
