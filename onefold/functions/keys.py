"""Combine the match keys of all rules into one column, so a single scan and join covers every rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from onefold.specs import Rule


def explode_keys(df: DataFrame, rules: Sequence[Rule], *keep_cols: str) -> DataFrame:
    """Explode each row into one row per complete match key, with ``keep_cols``, ``key_no`` (1-based) and ``key``.

    ``key`` is a struct with one field per rule, and only the field for ``key_no`` is populated. Values keep
    their types, so keys compare exactly and sort by the rule's columns.
    """
    numbered_rules = list(enumerate(rules, start=1))
    key_numbers_sql = ", ".join(
        f"if({rule.complete}, {key_no}, NULL)" for key_no, rule in numbered_rules
    )
    key_fields_sql = ", ".join(
        f"if(key_no = {key_no}, struct({', '.join(rule.key)}), NULL) AS {rule.name}"
        for key_no, rule in numbered_rules
    )
    return (
        df.selectExpr("*", f"explode(array({key_numbers_sql})) AS key_no")
        .filter("key_no IS NOT NULL")
        .selectExpr(*keep_cols, "key_no", f"struct({key_fields_sql}) AS key")
    )


def key_hashes(df: DataFrame, rules: Sequence[Rule], *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and a ``key_hash`` for each complete match key, for finding candidate matches."""
    return explode_keys(df, rules, *keep_cols).selectExpr(
        *keep_cols, "xxhash64(key) AS key_hash"
    )
