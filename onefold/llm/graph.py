"""Build connected components from blocks of candidate matches without materializing each block's pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.tasks import Columns, map_groups
from onefold.operators.components import connected_components
from onefold.operators.joins import lookup_join


def compare_in_tiles(
    candidates_df: DataFrame,
    block_cols: Sequence[str],
    payload_df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    tile_weight: int,
) -> DataFrame:
    """Compare the left and right nodes of each block, covering every pair in exactly one call to ``compare``.

    ``candidates_df`` must contain ``block_cols``, ``node``, ``weight`` and ``is_left``. Each side is hashed into
    buckets of about ``tile_weight`` total weight. Each pair of buckets is a separate group (a tile), so large blocks
    are distributed across tasks. Nodes are joined with their ``payload_df`` columns before comparison.
    """
    bucket_counts_df = candidates_df.groupBy(*block_cols).agg(
        F.expr(f"ceil(sum(if(is_left, weight, 0)) / {tile_weight}) AS left_parts"),
        F.expr(f"ceil(sum(if(is_left, 0, weight)) / {tile_weight}) AS right_parts"),
    )
    bucketed_df = lookup_join(
        candidates_df,
        bucket_counts_df.filter("left_parts > 0 AND right_parts > 0"),
        block_cols,
    ).selectExpr(
        "*",
        "pmod(xxhash64(node), if(is_left, left_parts, right_parts)) AS own",
        "explode(sequence(0, if(is_left, right_parts, left_parts) - 1)) AS other",
    )
    tile_key = F.struct(
        *block_cols,
        F.expr(
            "if(is_left, own * right_parts + other, other * right_parts + own) AS number"
        ),
    )
    tiles_df = lookup_join(
        bucketed_df.select("node", "is_left", tile_key.alias("tile")),
        payload_df,
        ["node"],
    )

    def compare_tile(tile: pa.Table) -> Columns:
        return compare(
            tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))
        )

    return map_groups(tiles_df, ["tile"], compare_tile, schema)


def local_connected_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Map each node to the minimum index in its component, reducing a tile's graph to one edge per node."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def component_leaders(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` on an edge ``(a, b)`` with ``component_id``, the minimum ``id`` in its connected component.

    ``is_leader`` flags exactly one node with that id per component. Null ids sort last.
    """
    components_df = connected_components(edges_df).join(
        nodes_df.select("node", "id"), "node"
    )
    leaders_df = components_df.groupBy("label").agg(
        F.expr("min(struct(id IS NULL AS unknown, id, node)) AS first")
    )
    members_df = lookup_join(components_df, leaders_df, ["label"])
    return members_df.selectExpr(
        "node", "first.node = node AS is_leader", "first.id AS component_id"
    )
