"""Reports on source data quality and the anonymity of masked data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onefold.operators.masking import masked_view
from onefold.specs import Domain


def source_profile(records: DataFrame, domain: Domain) -> DataFrame:
    """Count null, blank, padded, over-length, placeholder and distinct values per source and attribute."""
    string_columns = [F.col(name).cast("string") for name in domain.attribute_names]
    value_counts_df = (
        records.select("source_id", *string_columns)
        .unpivot("source_id", None, "attribute_name", "value")
        .groupBy("source_id", "attribute_name", "value")
        .agg(F.count("*").alias("copies"))
    )

    def lookup_setting(settings: Mapping[str, object], data_type: str) -> Column:
        pairs = (
            (F.lit(name), F.lit(value).cast(data_type))
            for name, value in settings.items()
        )
        return F.create_map(*(item for pair in pairs for item in pair))[
            F.col("attribute_name")
        ]

    value = F.col("value")
    is_blank = F.trim(value) == ""
    checks = {
        "record_count": F.lit(True),
        "null_count": value.isNull(),
        "blank_count": is_blank,
        "padded_count": ~is_blank & (F.trim(value) != value),
        "too_long_count": F.length(value)
        > lookup_setting({a.name: a.width for a in domain.attributes}, "int"),
        "placeholder_count": value
        == lookup_setting({a.name: a.placeholder for a in domain.attributes}, "string"),
    }
    return value_counts_df.groupBy("source_id", "attribute_name").agg(
        *(
            F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
        F.count(value).alias("distinct_count"),
    )


def masked_uniqueness(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Return the distribution of k-anonymity group sizes after masking the tagged columns.

    Rows with equal masked values form a group. Each ``group_size`` has a group count, a row count and the
    cumulative share of rows in groups up to that size. The unpartitioned window stays small because n rows
    yield fewer than sqrt(2n) distinct sizes.
    """
    masked_df = masked_view(df.select(*tags), tags)
    sizes_df = (
        masked_df.groupBy(*tags)
        .agg(F.count("*").alias("group_size"))
        .groupBy("group_size")
        .agg(
            F.count("*").alias("group_count"), F.sum("group_size").alias("master_count")
        )
    )
    cumulative_window = Window.orderBy("group_size")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("master_count")
    return sizes_df.withColumn(
        "cumulative_share",
        row_count.over(cumulative_window) / row_count.over(total_window),
    )
