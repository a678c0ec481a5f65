"""General DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

# Spark's sort prefix is built from the first sort column and holds only this many leading digits of a decimal.
PREFIX_DIGITS = 18


def quoted(column: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. The optimizer knows its size, and it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_sort_optimized_keys(df: DataFrame, key_exprs: Sequence[str]) -> list[str]:
    """Return grouping expressions equivalent to ``key_exprs``, optimized for windows and sort-based aggregates.

    High-precision decimals tie on their sort prefix and structs have none, so every comparison would decode both
    rows. If the first key has one of these types, its hash is prepended.
    """
    first_type = df.selectExpr(key_exprs[0]).schema[0].dataType
    needs_hash = (
        isinstance(first_type, StructType)
        or isinstance(first_type, DecimalType)
        and first_type.precision > PREFIX_DIGITS
    )
    return [f"hash({key_exprs[0]})", *key_exprs] if needs_hash else list(key_exprs)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the SQL sort expressions in ``order_by``.

    Spark applies the one-row limit both before and after the shuffle, so a hot key sends at most one
    row per input partition to its task.
    """
    window = f"PARTITION BY {', '.join(get_sort_optimized_keys(df, list(map(quoted, key_cols))))} ORDER BY {', '.join(order_by)}"
    return (
        df.selectExpr("*", f"row_number() OVER ({window}) AS _rank")
        .where("_rank = 1")
        .drop("_rank")
    )
