"""Validate unique and foreign key constraints, which schemas declare but file storage cannot enforce."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.frames import union_all


@dataclass(frozen=True)
class UniqueKey:
    """Requires ``column`` to be non-null and unique in each group defined by the ``within`` columns."""

    table: str
    column: str
    within: tuple[str, ...] = ()


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value of ``column`` to exist in the parent table."""

    table: str
    column: str
    parent: str
    parent_column: str = "id"


def check_constraints(
    read_table: Callable[[str], DataFrame],
    unique_keys: Iterable[UniqueKey],
    foreign_keys: Iterable[ForeignKey],
) -> DataFrame:
    """Return one row per constraint and violating ``key_value``, with the number of affected rows.

    ``violation`` is ``null_key``, ``duplicate_key`` or ``orphan``.
    """
    return union_all(
        [
            *(_find_key_violations(read_table(key.table), key) for key in unique_keys),
            *(
                _find_orphans(read_table(key.table), read_table(key.parent), key)
                for key in foreign_keys
            ),
        ]
    )


def _find_key_violations(df: DataFrame, key: UniqueKey) -> DataFrame:
    counts = (
        df.groupBy(F.col(key.column).alias("key_value"), *key.within)
        .agg(F.count("*").alias("copies"))
        .filter("key_value IS NULL OR copies > 1")
        .groupBy("key_value")
        .agg(F.sum("copies").alias("row_count"))
    )
    return _format_violations(
        counts,
        key,
        F.when(F.isnull("key_value"), "null_key").otherwise("duplicate_key"),
    )


def _find_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: ForeignKey
) -> DataFrame:
    child_keys = child_df.select(F.col(key.column).alias("key_value")).dropna()
    parent_keys = parent_df.select(
        F.col(key.parent_column).alias("key_value")
    ).distinct()
    counts = child_keys.groupBy("key_value").agg(F.count("*").alias("row_count"))
    return _format_violations(
        counts.join(parent_keys, "key_value", "left_anti"), key, F.lit("orphan")
    )


def _format_violations(
    counts: DataFrame, key: UniqueKey | ForeignKey, violation: Column
) -> DataFrame:
    return counts.select(
        F.lit(key.table).alias("table_name"),
        F.lit(key.column).alias("column_name"),
        violation.alias("violation"),
        "key_value",
        "row_count",
    )
