"""Assign sequential ids in a given sort order without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import materialize_with_metrics

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the upper bits.
ROW_BITS = 33


def greatest_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if the DataFrame is empty."""
    return df.selectExpr("coalesce(max(id), 0)").first()[0]


def assign_ids(
    df: DataFrame, order_by: Sequence[str], *, after: int = 0, column: str = "id"
) -> tuple[DataFrame, int]:
    """Assign consecutive ids starting at ``after + 1``; return the numbered rows and the last id used.

    The ``order_by`` columns must uniquely identify a row. Rows are range-partitioned, sorted and numbered within
    each partition, then offset by the row count of the preceding partitions. The partitions are checkpointed
    first, so ids are independent of input partitioning and task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df, metrics = materialize_with_metrics(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place"),
        {"row_count": "count(*)", "last_place": "coalesce(max(_place), 0)"},
    )
    index_expr = "_place"
    if last_partition_id := metrics["last_place"] >> ROW_BITS:
        partition_expr = f"cast(shiftright(_place, {ROW_BITS}) AS int)"
        row_counts = dict(indexed_df.groupBy(F.expr(partition_expr)).count().collect())
        offsets = accumulate(
            (
                row_counts.get(partition_id, 0)
                for partition_id in range(last_partition_id)
            ),
            initial=0,
        )
        offset_expr = (
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
        )
        index_expr = f"{offset_expr} + (_place & {(1 << ROW_BITS) - 1})"
    numbered_df = indexed_df.selectExpr(
        "*", f"{index_expr} + {after + 1} AS {column}"
    ).drop("_place")
    return numbered_df, after + metrics["row_count"]
