"""Global prefix sums without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.frames import create_literal_df
from onefold.llm.arrays import lengths_to_bounds
from onefold.llm.scratch import ScratchSpace
from onefold.llm.tasks import ship_package


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add ``rows_before`` and ``size_before``, the count and summed ``size`` of all preceding rows.

    Returns the resulting DataFrame and the grand total of ``size``.

    Rows are range partitioned and summed within each partition, then offset by the totals of the preceding
    partitions. Only those totals are collected to the driver. The partitions are materialized first so that task
    retries cannot change their boundaries. Ties in ``order_by`` are broken by input partition, so tied rows may
    span several ranges.
    """
    spark = df.sparkSession
    ship_package(spark)
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    running_totals_udf = F.arrow_udf(
        _running_totals, "rows bigint, size bigint"
    ).asNondeterministic()
    local_sums = partitioned.sortWithinPartitions(*order_by, "_origin").select(
        *df.columns,
        F.spark_partition_id().alias("_range"),
        running_totals_udf("size").alias("_within"),
    )
    local_sums = ScratchSpace(spark).keep(local_sums, "ranges")

    partition_totals = sorted(
        local_sums.groupBy("_range").agg(F.count("*"), F.sum("size")).collect()
    )
    partition_ids, counts, sizes = (
        [row[field] for row in partition_totals] for field in range(3)
    )
    offsets = zip(
        partition_ids,
        accumulate(counts, initial=0),
        accumulate(sizes, initial=0),
        strict=False,
    )
    offsets_df = create_literal_df(
        spark, offsets, "_range int, _rows bigint, _size bigint"
    )
    global_sums = local_sums.join(F.broadcast(offsets_df), "_range").select(
        *df.columns,
        F.expr("_rows + _within.rows AS rows_before"),
        F.expr("_size + _within.size AS size_before"),
    )
    return global_sums, sum(sizes)


def _running_totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    num_rows = total_size = 0
    for sizes in batches:
        offsets = total_size + lengths_to_bounds(sizes.to_numpy())
        yield pa.StructArray.from_arrays(
            [pa.arange(num_rows, num_rows + len(sizes)), offsets[:-1]], ["rows", "size"]
        )
        num_rows = num_rows + len(sizes)
        total_size = offsets[-1]
