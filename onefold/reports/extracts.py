"""Reports on extract latency, data quality and changes between snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.frames import union_all
from onefold.specs import Table

LAG_PERCENTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
PERCENTILE_ACCURACY = 2000


def extract_lag(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the lag in seconds between modification and extraction, per table and extract month.

    ``row_count`` and ``max_lag`` are exact. The percentiles come from a mergeable sketch with a rank error of
    at most 0.05% of the row count.
    """
    lags_df = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.expr("trunc(cast(extract_ts AS date), 'month') AS month_start"),
            F.expr("cast(extract_ts - last_modified AS bigint) AS seconds"),
        )
        for name, df in extracts.items()
    )
    percentiles = F.percentile_approx(
        "seconds", list(LAG_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        lags_df.filter("seconds IS NOT NULL")
        .groupBy("table_name", "month_start")
        .agg(
            F.count("*").alias("row_count"),
            F.max("seconds").alias("max_lag"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(LAG_PERCENTILES)
            ),
        )
    )


def extract_health(extract: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Count the late, future-dated and null-key rows that incremental runs would mishandle, per extract date.

    This is a single aggregation, so ``extract`` may be a streaming DataFrame.
    """
    return extract.groupBy(F.col("extract_ts").cast("date").alias("extract_date")).agg(
        F.expr("count(*) AS row_count"),
        F.expr(
            f"count_if(extract_ts - last_modified > INTERVAL '{late_after_hours}' HOUR) AS late_rows"
        ),
        F.expr("count_if(last_modified > extract_ts) AS future_rows"),
        F.expr("count_if(id IS NULL) AS keyless_rows"),
        F.expr("max(last_modified) AS max_last_modified"),
    )


def snapshot_changes(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Compare ``after`` with ``before`` and return the rows of ``after`` with an ``action`` column.

    The action is ``inserted``, ``updated`` or ``unchanged``. A new extract timestamp alone is not an update.
    """
    key = F.struct(*table.key)
    values = F.struct(*(column for column in after.columns if column != table.arrival))
    previous_df = before.select(key.alias("_key"), values.alias("_values"))
    action = (
        F.when(F.isnull("_values"), "inserted")
        .when(values == F.col("_values"), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous_df, key == F.col("_key"), "left").select(
        *after.columns, action.alias("action")
    )
