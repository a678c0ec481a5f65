"""Inspect expressions using Spark's analyzer, without reading any data."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Catalyst class names of aggregates whose result is unaffected by duplicate rows.
DUPLICATE_INSENSITIVE_AGGREGATES = {
    "Min",
    "Max",
    "BoolAnd",
    "BoolOr",
    "BitAndAgg",
    "BitOrAgg",
    "CollectSet",
    "HyperLogLogPlusPlus",
}

# Expressions that depend on state outside their input rows: the current time, the session or other tables.
VOLATILE_EXPRESSIONS = (
    "Current",
    "Now",
    "LocalTimestamp",
    "ScalarSubquery",
    "ListQuery",
    "Exists",
)


@dataclass(frozen=True)
class ExpressionUsage:
    """Describes how an expression depends on its input rows.

    Attributes:
        columns: Lowercase ``(alias, name)`` pairs of the referenced columns, with ``*`` expanded.
        aggregates: Whether the expression contains an aggregate.
        counts_repeats: Whether duplicate rows can affect the result.
        is_volatile: Whether the result can change for the same input rows.
    """

    columns: frozenset[tuple[str, str]]
    aggregates: bool
    counts_repeats: bool
    is_volatile: bool

    @property
    def aliases(self) -> set[str]:
        return {alias for alias, _ in self.columns}


def analyze_expression(df: DataFrame, sql: str) -> ExpressionUsage:
    """Resolve a SQL expression against ``df`` and report how it depends on the input."""
    input_plan, node = (
        df._jdf.queryExecution().analyzed(),
        df.selectExpr(sql)._jdf.queryExecution().analyzed(),
    )
    columns, expr_nodes, is_nondeterministic = set(), [], False
    while not node.fastEquals(input_plan) and node.children().size() == 1:
        columns |= {
            (c.qualifier().mkString(".").lower(), c.name().lower())
            for c in _iter_scala_seq(node.references().toSeq())
        }
        for expression in _iter_scala_seq(node.expressions()):
            expr_nodes += json.loads(expression.toJSON())
            is_nondeterministic |= not expression.deterministic()
        node = node.children().head()

    class_names = [expr_node["class"].rpartition(".")[2] for expr_node in expr_nodes]
    agg_indices = [
        i
        for i, class_name in enumerate(class_names)
        if class_name == "AggregateExpression"
    ]
    is_duplicate_sensitive = any(
        not expr_nodes[i]["isDistinct"]
        and class_names[i + 1] not in DUPLICATE_INSENSITIVE_AGGREGATES
        for i in agg_indices
    )
    is_volatile = is_nondeterministic or any(
        class_name.startswith(VOLATILE_EXPRESSIONS) for class_name in class_names
    )
    return ExpressionUsage(
        frozenset(columns),
        bool(agg_indices),
        is_duplicate_sensitive or is_nondeterministic,
        is_volatile,
    )


def projection_sql(df: DataFrame) -> str:
    """Return the SELECT list for the last operation on ``df``, which must be a projection of unqualified columns."""
    return ", ".join(
        column.sql()
        for column in _iter_scala_seq(df._jdf.queryExecution().analyzed().projectList())
    )


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(i) for i in range(sequence.size()))
