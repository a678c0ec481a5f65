"""Filter a large table by key, choosing a strategy that minimizes reads for the number of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType

from onefold.execution import materialize_with_metrics
from onefold.functions.frames import quoted
from onefold.operators.joins import (
    broadcast_within_budget,
    filter_by_keys,
    non_null_key_expr,
    row_size_expr,
)

PUSHED_KEYS = 500
PUSHDOWN_TYPES = (IntegralType, DecimalType, StringType)

# For longer IN lists, Parquet checks only the list's min/max range against its statistics.
MAX_IN_LIST_SIZE = 10


class KeyFilter:
    """Filter DataFrames by the distinct rows of ``keys``, which are materialized once.

    Matching is null-safe, so drop null keys beforehand if they should not match.

    Up to ``PUSHED_KEYS`` keys are pushed down as a scan predicate, letting Parquet skip most pages of a table sorted
    by the key. Larger key sets are broadcast if their measured size allows, which avoids shuffling the table, and
    otherwise fall back to a regular join. All strategies return the same rows.
    """

    def __init__(self, keys: DataFrame) -> None:
        metric_exprs = {
            "keys": "count(*)",
            "size": f"coalesce(sum({row_size_expr(keys.columns)}), 0)",
        }
        metric_exprs["incomplete"] = (
            f"count_if(NOT {non_null_key_expr(list(map(quoted, keys.columns)))})"
        )
        self.rows, metrics = materialize_with_metrics(keys.distinct(), metric_exprs)
        self._count = metrics["keys"]
        self._size = metrics["size"]
        self._has_nulls = bool(metrics["incomplete"])
        self.are_listed = self._count <= PUSHED_KEYS and all(
            isinstance(k.dataType, PUSHDOWN_TYPES) for k in keys.schema
        )
        self._listed = self.rows.collect() if self.are_listed and self._count else []

    def __len__(self) -> int:
        return self._count

    def pick(self, df: DataFrame, *key_columns: Column | str) -> DataFrame:
        """Return the rows whose ``key_columns`` match a key. Defaults to the key set's column names."""
        if not self._count:
            return df.filter("false")
        key_columns = self._key(key_columns)
        for index, column in enumerate(key_columns if self._listed else ()):
            df = df.filter(
                _null_safe_isin(column, {row[index] for row in self._listed})
            )
        return (
            df
            if self._listed and len(key_columns) == 1
            else self._join(df, key_columns, "left_semi")
        )

    def omit(self, df: DataFrame, *key_columns: Column | str) -> DataFrame:
        """Return the rows that match no key (the complement of :meth:`pick`)."""
        return (
            self._join(df, self._key(key_columns), "left_anti") if self._count else df
        )

    def _key(self, key_columns: Sequence[Column | str]) -> list[Column]:
        return [
            F.col(column) if isinstance(column, str) else column
            for column in key_columns or self.rows.columns
        ]

    def _join(
        self, df: DataFrame, key_columns: Sequence[Column], how: str
    ) -> DataFrame:
        keys_df = broadcast_within_budget(self.rows, self._size)
        return filter_by_keys(df, key_columns, keys_df, how, with_nulls=self._has_nulls)


def _null_safe_isin(column: Column, values: set) -> Column:
    literals = sorted(values - {None})
    predicates = [
        column.isin(literals[i : i + MAX_IN_LIST_SIZE])
        for i in range(0, len(literals), MAX_IN_LIST_SIZE)
    ]
    return _any_of([*predicates, column.isNull()] if None in values else predicates)


def _any_of(predicates: Sequence[Column]) -> Column:
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )
