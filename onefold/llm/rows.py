"""Helpers for passing input columns through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.llm.tasks import text_bytes


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``added_cols``, which replace any fields with the same names."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *added_cols
    )


def text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of ``text``, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 32)).alias("digest")
