"""Connected components of nodes linked by shared keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import materialize, materialize_with_metrics
from onefold.operators.joins import lookup_join


def group_by_shared_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group ``node`` values that are transitively connected by shared keys.

    Returns ``node``, its group's ``least_node`` and ``group_size``; nodes that share no key are omitted.
    Each node is linked only to the minimum node for its key, so a key with n occurrences produces n edges.
    """
    hubs = (
        df.groupBy(*key_cols)
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub != last")
        .drop("last")
    )
    labels = connected_components(
        lookup_join(df, hubs, key_cols).selectExpr("hub AS a", "node AS b")
    )
    groups = labels.groupBy("label").agg(
        F.min("node").alias("least_node"), F.count("*").alias("group_size")
    )
    return lookup_join(labels, groups, ["label"]).drop("label")


def attach_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Join the output of :func:`group_by_shared_keys` on ``node``. Isolated nodes become singleton groups."""
    return nodes.join(groups, "node", "left").withColumns(
        {
            "least_node": F.coalesce("least_node", "node"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` connected to another node by an edge ``(a, b)``.

    Contracts the graph until no edges remain, then propagates labels back through the contractions. Priorities
    are re-randomized each round, so the graph shrinks by a constant factor regardless of topology and the work
    is a geometric series (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions: list[DataFrame] = []
    while True:
        canonical_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges, {"edge_count": "count(*)"}
        )
        if not metrics["edge_count"]:
            break
        contractions.append(_compute_contraction_labels(edges, seed=len(contractions)))
        for endpoint in ("a", "b"):
            relabeled = lookup_join(
                edges.withColumnRenamed(endpoint, "node"), contractions[-1], ["node"]
            )
            edges = relabeled.drop("node").withColumnRenamed("label", endpoint)

    labels = edges.selectExpr("a AS node", "b AS label").limit(0)
    for contraction in reversed(contractions):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        joined = lookup_join(contraction, final_labels, ["label"], "left")
        labels = joined.selectExpr("node", "coalesce(final, label) AS label")
    return materialize(labels)


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with either its top-priority neighbor or that neighbor's own top-priority neighbor.

    The higher-priority of the two is used, so a star of any size contracts in a single round.
    """
    best_neighbors = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.expr(
                f"min(struct(xxhash64({seed}, neighbour) AS priority, neighbour)) AS pick"
            )
        )
    )
    next_hops = best_neighbors.selectExpr("node AS via", "pick AS next_pick")
    two_hops = lookup_join(
        best_neighbors.selectExpr("*", "pick.neighbour AS via"), next_hops, ["via"]
    )
    return two_hops.selectExpr("node", "least(pick, next_pick).neighbour AS label")
