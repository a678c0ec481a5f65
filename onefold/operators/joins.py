"""Skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.execution import materialize_with_metrics
from onefold.functions.frames import quoted

BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32
HOT_KEY_ROWS = 100_000
SAMPLED_PER_HOT_KEY = 100
SALTS = 1024


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. That rules out the most common case, where
    the table was just aggregated on the join key. Adding the key's hash to the join keys forces a dedicated
    shuffle, so skewed partitions can always be split. A small table is still broadcast.
    """
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    for column in on:
        if row_types[column] != table_types[column]:
            raise TypeError(
                f"cannot join on {column}: {row_types[column]} is not {table_types[column]}"
            )
    key_hash = f"xxhash64({', '.join(map(quoted, on))}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        table.selectExpr("*", key_hash), ["_key_hash", *on], how
    )
    return joined.drop("_key_hash")


def skew_join_condition(left: str, right: str) -> Column:
    """Build an equi-join condition on two same-typed expressions, with the skew handling of :func:`lookup_join`."""
    return F.expr(f"xxhash64({left}) = xxhash64({right}) AND {left} = {right}")


def update_from(table: DataFrame, changes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Overwrite matching rows of ``table`` with the column values in ``changes``, including nulls."""
    update_columns = [column for column in changes.columns if column not in on]
    updates = changes.selectExpr(
        *map(quoted, on), f"struct({', '.join(map(quoted, update_columns))}) AS _new"
    )

    def column_expr(column: str) -> str:
        name = quoted(column)
        return (
            f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
            if column in update_columns
            else name
        )

    return table.join(updates, list(on), "left").selectExpr(
        *map(column_expr, table.columns)
    )


def upsert(table: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``rows`` into ``table``, matching on ``key`` with null-safe equality."""
    return filter_by_keys(
        table, list(map(F.col, key)), rows.select(*key), "left_anti"
    ).unionByName(rows)


def filter_by_keys(
    table: DataFrame,
    key: Sequence[Column],
    keys: DataFrame,
    how: str,
    *,
    with_nulls: bool = True,
) -> DataFrame:
    """Semi- or anti-join a table's ``key`` to the columns of ``keys``, using null-safe equality by default.

    Spark sorts and hashes plain columns much faster than a struct, especially with ``with_nulls=False``, which
    is safe when ``keys`` has no nulls. The last column is compared first because it is the most selective.
    """
    key_aliases = [f"_key_{i}" for i in range(len(key))]
    equals = F.equal_null if with_nulls else eq
    conditions = [
        equals(column, F.col(alias))
        for column, alias in zip(key, key_aliases, strict=True)
    ]
    return table.join(keys.toDF(*key_aliases), conditions[::-1], how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the broadcast threshold.

    Broadcasting avoids shuffling the larger side of a join. Above the threshold, the join shuffles as usual.
    """
    materialized, metrics = materialize_with_metrics(
        df, {"size": f"coalesce(sum({row_size_expr(df.columns)}), 0)"}
    )
    return broadcast_within_budget(materialized, metrics["size"])


def broadcast_within_budget(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if the caller-measured ``size`` in bytes is within the broadcast threshold."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def can_broadcast(rows: int) -> bool:
    """Return whether this many rows could fit within the broadcast threshold, counting only per-row overhead."""
    return rows * ROW_OVERHEAD_BYTES <= BROADCAST_BYTES


def row_size_expr(columns: Sequence[str]) -> str:
    """Build an expression that estimates the broadcast size in bytes of a row with these columns."""
    string_casts = ", ".join(f"cast({quoted(column)} AS string)" for column in columns)
    return f"octet_length(concat_ws('', {string_casts})) + {ROW_OVERHEAD_BYTES}"


def build_key_set(keys: DataFrame) -> DataFrame:
    """Deduplicate and materialize ``keys`` for filtering a much larger table, with a broadcast hint if small."""
    return broadcast_if_small(keys.distinct())


def semi_join_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table to the rows that match one of ``keys``; see :func:`build_key_set`."""
    return table.join(build_key_set(keys), keys.columns, "left_semi").select(
        *map(quoted, table.columns)
    )


def upsert_for_reuse(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`upsert`, but optimized for repeated reads: ``rows`` is computed once, ``table`` only scanned."""
    rows, metrics = materialize_with_metrics(rows, {"row_count": "count(*)"})
    keys = broadcast_within_budget(
        rows.select(key), metrics["row_count"] * ROW_OVERHEAD_BYTES
    )
    return (
        table.join(keys, key, "left_anti")
        .unionByName(rows)
        .select(*map(quoted, table.columns))
    )


def non_null_key_expr(key: Sequence[str]) -> str:
    """Build a predicate that is true when every SQL expression in ``key`` is non-null."""
    return "(" + " AND ".join(f"{expr} IS NOT NULL" for expr in key) + ")"


def find_hot_keys(
    df: DataFrame, key: Sequence[str], max_rows: int | None = None
) -> DataFrame | None:
    """Return the hashes of fully non-null keys with at least ``HOT_KEY_ROWS`` rows, or None if there are none.

    Keys are counted in a fixed-fraction sample, so those above the threshold are detected at any table size; keys
    somewhat below it may also be included. The list only affects how work is distributed, never query results.
    Pass ``max_rows``, a known upper bound on the row count, to skip the scan for small inputs.
    """
    if max_rows is not None and max_rows < HOT_KEY_ROWS:
        return None
    fraction = min(1.0, SAMPLED_PER_HOT_KEY / HOT_KEY_ROWS)
    expected = fraction * HOT_KEY_ROWS
    four_standard_errors = 4 * (expected * (1 - fraction)) ** 0.5
    counts = (
        df.filter(non_null_key_expr(key))
        .sample(fraction, seed=0)
        .groupBy(F.expr(_hot_hash(key)))
        .count()
    )
    hot_keys = counts.filter(
        F.col("count") >= expected - four_standard_errors
    ).selectExpr("_hot_hash", "true AS _hot")
    hot_keys, metrics = materialize_with_metrics(hot_keys, {"keys": "count(*)"})
    return (
        broadcast_within_budget(hot_keys, metrics["keys"] * ROW_OVERHEAD_BYTES)
        if metrics["keys"]
        else None
    )


def flag_hot_keys(
    rows: DataFrame, key: Sequence[str], hot: DataFrame | None
) -> DataFrame:
    """Add a ``_hot`` column that flags rows whose key was detected by :func:`find_hot_keys`."""
    if hot is None:
        return rows.withColumn("_hot", F.lit(False))
    flagged = lookup_join(
        rows.selectExpr("*", _hot_hash(key)), hot, ["_hot_hash"], "left"
    ).drop("_hot_hash")
    return flagged.withColumn(
        "_hot", F.expr(f"_hot IS TRUE AND {non_null_key_expr(key)}")
    )


def _hot_hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)}) AS _hot_hash"


def join_children(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_key: str,
    *,
    hot: DataFrame | None,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join ``parents`` to ``children`` on two SQL expressions, handling skew in the child key.

    AQE cannot split the nullable side of an outer join, so children with hot keys are salted by
    ``spread_by`` and their parents are replicated once per salt value in use.
    Both sides keep their aliases.
    """
    join_condition = skew_join_condition(parent_key, child_key)
    if hot is None:
        return parents.join(children, join_condition, "left")

    salt = f"if(_hot, pmod(xxhash64({', '.join(spread_by)}), {SALTS}), NULL)"
    salted = flag_hot_keys(children, [child_key], hot).withColumn("_salt", F.expr(salt))
    used_salts = build_key_set(
        salted.filter("_hot").selectExpr(
            f"{child_key} AS _hot_key", "_salt AS _parent_salt"
        )
    )
    return (
        parents.join(used_salts, F.expr(f"{parent_key} = _hot_key"), "left")
        .join(salted, join_condition & F.expr("_parent_salt <=> _salt"), "left")
        .drop("_hot_key", "_parent_salt", "_salt", "_hot")
    )
