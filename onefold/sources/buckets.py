"""Store extracts as Spark tables bucketed by key.

Every run selects the latest version of each key, which shuffles an extract's full history. Bucketing co-locates all
versions of a key, so each row is shuffled only once, at write time. Jobs read bucketed tables through a
:class:`~onefold.sources.catalog.Catalog` without a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.frames import quoted
from onefold.operators.joins import find_hot_keys
from onefold.sources.catalog import cast_to_declared_schema
from onefold.specs import ConfigError, Table


def append_bucketed(batch_df: DataFrame, table: Table, buckets: int) -> None:
    """Append rows to a bucketed table in the session catalog, creating it with that many ``buckets`` if needed.

    Each bucket is read by a single task, so size the bucket count for future growth, aiming for a few hundred megabytes
    per bucket. For the same reason, a batch with a hot key (including null) is rejected. Skewed extracts are better
    stored as plain files.
    """
    if not table.key:
        raise ConfigError(f"table {table.name} has no key to bucket by")
    df = cast_to_declared_schema(batch_df, table)
    key = list(map(quoted, table.key))
    if find_hot_keys(df, [f"struct({', '.join(key)})"]) is not None:
        raise ConfigError(
            f"a key of table {table.name} has too many rows for one bucket"
        )
    rebalanced_df = (
        df.withColumn("_bucket", F.pmod(F.hash(*key), buckets))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )
    rebalanced_df.write.bucketBy(buckets, *table.key).sortBy(*table.key).saveAsTable(
        table.name, "parquet", "append"
    )
