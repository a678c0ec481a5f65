"""Migrate a master table to its domain's current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.operators.masking import tag_columns
from onefold.specs import Domain


def migrate_master(master: DataFrame, domain: Domain) -> DataFrame:
    """Conform a master table to the domain's columns, types and tags.

    Existing values, including ids, are preserved. Columns missing from ``master`` are filled with their defaults.
    """
    existing_columns = set(master.columns)
    defaults = {
        c.name: F.lit(c.default)
        for c in domain.master_columns
        if c.name not in existing_columns
    }
    migrated_df = master.withColumns(defaults).selectExpr(
        *(f"cast({c.name} AS {c.data_type}) AS {c.name}" for c in domain.master_columns)
    )
    return tag_columns(migrated_df, domain.tags)
