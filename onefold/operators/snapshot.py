"""Build latest snapshots and version history from repeatedly extracted tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from onefold.execution import materialize, materialize_with_metrics
from onefold.functions.frames import first_per_key, get_sort_optimized_keys, quoted
from onefold.operators.groups import add_group_sequence
from onefold.operators.joins import (
    broadcast_within_budget,
    find_hot_keys,
    can_broadcast,
    row_size_expr,
)
from onefold.operators.picking import KeyFilter
from onefold.specs import Table

WIDE_TYPES = (StringType, BinaryType, ArrayType, StructType)


def _get_ranking_columns(
    columns: Sequence[str], table: Table
) -> tuple[list[str], list[str]]:
    order_columns = [
        table.arrival,
        *(column for column in table.tiebreak if column in columns),
    ]
    return order_columns, [
        column for column in columns if column not in (*order_columns, *table.key)
    ]


def version_order_exprs(columns: Sequence[str], table: Table) -> list[str]:
    """Return the sort expressions that rank a key's versions. The greatest version is the current one."""
    return [
        quoted(column)
        for column_group in _get_ranking_columns(columns, table)
        for column in column_group
    ]


def _version_order_desc(columns: Sequence[str], table: Table) -> list[str]:
    return [
        f"{column} DESC NULLS LAST" for column in version_order_exprs(columns, table)
    ]


def get_latest_versions(extract: DataFrame, table: Table) -> DataFrame:
    """Deduplicate an extract to the latest row per key, keeping the extraction timestamp.

    Ties are broken by the tie-break columns and then the remaining columns, all descending, so the result
    is independent of row order. Nulls sort last, and null keys form a single group.
    """
    return first_per_key(
        extract, table.key, _version_order_desc(extract.columns, table)
    )


def get_latest_snapshot(extract: DataFrame, table: Table) -> DataFrame:
    """Return the snapshot that jobs read: :func:`get_latest_versions` without the extraction timestamp."""
    return get_latest_versions(extract, table).drop(table.arrival)


def select_latest_columns(
    extract: DataFrame, table: Table, columns: Collection[str]
) -> DataFrame:
    """Return the key and ``columns`` of :func:`get_latest_snapshot` without shuffling unused wide columns.

    Any column can break a tie, but it affects the result only if it precedes a requested column in the sort order
    and the key's top-ranked versions differ in a requested column. Full rows are fetched only for those few keys.
    """
    output_columns = [
        column
        for column in extract.columns
        if column in (*table.key, *columns) and column != table.arrival
    ]
    order_columns, fallback_columns = _get_ranking_columns(extract.columns, table)
    while fallback_columns and fallback_columns[-1] not in output_columns:
        fallback_columns.pop()
    pruned_df = extract.select(
        *map(quoted, dict.fromkeys((*table.key, *order_columns, *fallback_columns)))
    )
    if not any(
        isinstance(pruned_df.schema[c].dataType, WIDE_TYPES)
        for c in fallback_columns
        if c not in output_columns
    ):
        return get_latest_versions(pruned_df, table).select(
            *map(quoted, output_columns)
        )

    order_sql = ", ".join(map(quoted, order_columns))
    output_sql = ", ".join(map(quoted, output_columns))
    hash_expr = f"xxhash64({output_sql}, {', '.join(f'{quoted(column)} IS NULL' for column in output_columns)})"
    bounds_df = pruned_df.groupBy(
        *map(F.expr, get_sort_optimized_keys(pruned_df, list(map(quoted, table.key))))
    ).agg(
        F.expr(
            f"max(struct({order_sql}, {hash_expr} AS _variant, struct({output_sql}) AS _row)) AS _high"
        ),
        F.expr(f"max(struct({order_sql}, ~{hash_expr} AS _variant)) AS _low"),
    )
    latest_df = bounds_df.selectExpr(
        "_high._row.*", "_high._variant != ~_low._variant AS _tied"
    )
    latest_df, metrics = materialize_with_metrics(
        latest_df, {"tied_bytes": f"sum(if(_tied, {row_size_expr(table.key)}, 0))"}
    )
    if not metrics["tied_bytes"]:
        return latest_df.drop("_tied")
    key_struct = F.struct(*table.key)
    tied_keys = broadcast_within_budget(
        latest_df.filter("_tied").select(key_struct.alias("_key")),
        metrics["tied_bytes"],
    )
    tied_df = pruned_df.join(tied_keys, key_struct == F.col("_key"), "semi")
    return (
        latest_df.filter("NOT _tied")
        .drop("_tied")
        .union(get_latest_versions(tied_df, table).select(*map(quoted, output_columns)))
    )


def compare_delivery(
    current_df: DataFrame, delivery: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Compare a delivery with the stored current rows; return the rows to upsert and the rows they replace.

    Versions that do not outrank the stored version are ignored, so deliveries are idempotent and can
    arrive in any order.
    """
    incoming_df, metrics = materialize_with_metrics(
        get_latest_versions(delivery, table), {"keys": "count(*)"}
    )
    # Prefilter only if the keys can be broadcast; otherwise it would shuffle all stored rows, as the comparison does.
    stored_df = (
        KeyFilter(incoming_df.select(*table.key)).pick(current_df)
        if can_broadcast(metrics["keys"])
        else current_df
    )
    return compare_versions(stored_df, incoming_df, table)


def compare_versions(
    stored_df: DataFrame, incoming_df: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to upsert and the rows they replace, as in :func:`compare_delivery`.

    ``incoming_df`` must have one version per key, and ``stored_df`` must include the stored rows for those keys.
    """
    order_sql = ", ".join(
        [*_version_order_desc(stored_df.columns, table), "_stored DESC"]
    )
    window = f"PARTITION BY {', '.join(map(quoted, table.key))} ORDER BY {order_sql}"
    changes = materialize(
        stored_df.withColumn("_stored", F.lit(True))
        .unionByName(incoming_df.withColumn("_stored", F.lit(False)))
        .withColumn("_wins", F.expr(f"row_number() OVER ({window}) = 1"))
        .filter("_wins != _stored")
    )
    return changes.filter("_wins").select(*stored_df.columns), changes.filter(
        "_stored"
    ).select(*stored_df.columns)


def compare_with_history(
    history: DataFrame, delivery: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`compare_delivery`, but against the full history. Only versions of the delivered keys are shuffled."""
    stored_df = KeyFilter(delivery.select(*table.key)).pick(history)
    return compare_versions(
        get_latest_versions(stored_df, table),
        materialize(get_latest_versions(delivery, table)),
        table,
    )


def build_version_history(extract: DataFrame, table: Table) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and period of unchanged values.

    Rows with a null key or extraction timestamp are ignored, and changes to tie-break columns alone do not
    create a version. ``version_no`` starts at 1. Each version spans ``valid_from`` to ``valid_to``, which is
    exclusive and is null for the current version.
    """
    key_columns = list(table.key)
    arrival_column = table.arrival
    tracked_columns = [
        c
        for c in extract.columns
        if c not in (*key_columns, arrival_column, *table.tiebreak)
    ]
    valid_df = extract.dropna(subset=[*key_columns, arrival_column])
    hot_keys = find_hot_keys(valid_df, key_columns)

    deduplicated_df = first_per_key(
        valid_df,
        [*key_columns, arrival_column],
        _version_order_desc(extract.columns, table),
    )
    changes = (
        add_group_sequence(
            deduplicated_df,
            key_columns,
            [arrival_column],
            hot=hot_keys,
            previous=tracked_columns,
        )
        .filter(~F.struct(*tracked_columns).eqNullSafe(F.col("previous")))
        .select(*key_columns, *tracked_columns, arrival_column)
    )
    return add_group_sequence(
        changes, key_columns, [arrival_column], hot=hot_keys, following=[arrival_column]
    ).select(
        *key_columns,
        F.col("position").cast("int").alias("version_no"),
        *tracked_columns,
        F.col(arrival_column).alias("valid_from"),
        F.col("following")[arrival_column].alias("valid_to"),
    )
