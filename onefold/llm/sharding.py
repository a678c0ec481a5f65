"""Assignment of documents to contiguous shards balanced by byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.prefix_sums import with_prefix_sums
from onefold.llm.rows import unwrap_rows, wrap_rows
from onefold.llm.tasks import text_bytes


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` id, and ``slot``, a consecutive zero-based row number within the shard.

    A document's size is the UTF-8 byte length of its ``text`` plus one for a separator. The cumulative size in
    ``doc_id`` order is split into equal byte ranges, and each document is assigned to the range containing its
    midpoint. A shard therefore deviates from its target size by at most the largest document, and can be empty only
    if a document exceeds the target. The result is stored in that order, so ``write.partitionBy("shard")`` needs no
    further shuffle.

    Null text has size 1. Null ids sort first, ties on id are broken by a hash of the text, and duplicate rows each
    get their own slot. Input columns are preserved unless they share a name with an added column.
    Empty input returns no rows. Texts are not split, so each must fit in a task's memory.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with_sizes = wrap_rows(
        docs,
        size=F.octet_length(text_bytes()).cast("bigint") + 1,
        tie=F.xxhash64("text"),
    )
    with_offsets, total = with_prefix_sums(with_sizes, ["row.doc_id", "tie"])
    midpoint_x2 = "cast(2 * size_before + size AS decimal(20, 0))"
    sharded = with_offsets.withColumn(
        "shard",
        F.expr(f"cast({midpoint_x2} * {num_shards} div {2 * max(total, 1)} AS int)"),
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    with_slots = sharded.join(F.broadcast(shard_starts), "shard").withColumn(
        "slot", F.expr("rows_before - first_row")
    )
    return unwrap_rows(with_slots, "size", "shard", "slot")
