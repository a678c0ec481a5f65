"""Skew-tolerant window operations.

A window needs only one shuffle, but it processes each group in a single task. Oversized groups are detected up
front by :func:`~onefold.operators.joins.find_hot_keys` and use a separate plan that gives the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onefold.functions.frames import get_sort_optimized_keys
from onefold.operators.joins import (
    broadcast_if_small,
    non_null_key_expr,
    lookup_join,
    flag_hot_keys,
)
from onefold.operators.numbering import assign_ids


def add_group_aggregates(
    df: DataFrame,
    key: Sequence[str],
    aggregates: Mapping[str, str],
    *,
    hot: DataFrame | None,
) -> DataFrame:
    """Add the named per-key aggregates to every row.

    Rows with a null in their key get null aggregates and are not shuffled. Hot-key rows also avoid the shuffle,
    provided their aggregates are small enough to broadcast.
    """
    flagged = flag_hot_keys(df.filter(non_null_key_expr(key)), key, hot)
    window = f"PARTITION BY {', '.join(get_sort_optimized_keys(df, key))}"
    non_hot_rows = flagged.filter("NOT _hot").selectExpr(
        "* EXCEPT (_hot)",
        *(f"{sql} OVER ({window}) AS {name}" for name, sql in aggregates.items()),
    )
    result = non_hot_rows.unionByName(
        df.filter(f"NOT {non_null_key_expr(key)}"), allowMissingColumns=True
    )
    if hot is None:
        return result
    hot_rows = flagged.filter("_hot").drop("_hot")
    per_key = hot_rows.groupBy(*key).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return result.unionByName(lookup_join(hot_rows, broadcast_if_small(per_key), key))


def add_group_sequence(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    hot: DataFrame | None,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the 1-based row number per key in ascending ``order_by`` order, plus lag and lead values.

    The columns listed in ``previous`` and ``following`` are returned in structs of those names, which are null
    at group boundaries. ``order_by`` must be unique within each key. Hot-key rows are sorted across multiple
    tasks and self-joined on position to get their lag and lead values.
    """
    neighbours = {"previous": (-1, previous), "following": (1, following)}
    neighbours = {
        name: (offset, F.struct(*columns))
        for name, (offset, columns) in neighbours.items()
        if columns
    }
    flagged = flag_hot_keys(df, key, hot)
    window = Window.partitionBy(*key).orderBy(*order_by)
    non_hot_rows = flagged.filter("NOT _hot").select(
        "*",
        F.row_number().over(window).cast("bigint").alias("position"),
        *(
            F.lead(values, offset).over(window).alias(name)
            for name, (offset, values) in neighbours.items()
        ),
    )
    if hot is None:
        return non_hot_rows.drop("_hot")

    numbered, _ = assign_ids(
        flagged.filter("_hot"), [*key, *order_by], column="_number"
    )
    hot_rows = lookup_join(
        numbered,
        broadcast_if_small(
            numbered.groupBy(*key).agg(F.min("_number").alias("_first"))
        ),
        key,
    )
    for name, (offset, values) in neighbours.items():
        shifted = numbered.select(
            *key, (F.col("_number") - offset).alias("_number"), values.alias(name)
        )
        hot_rows = hot_rows.join(shifted, [*key, "_number"], "left")
    hot_rows = hot_rows.withColumn("position", F.col("_number") - F.col("_first") + 1)
    return non_hot_rows.unionByName(hot_rows.drop("_number", "_first")).drop("_hot")
