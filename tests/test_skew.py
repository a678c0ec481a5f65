"""Tests for core operators on skewed data, where one key accounts for a third of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from onefold.operators import joins
from onefold.operators.groups import add_group_aggregates, add_group_sequence
from onefold.operators.joins import (
    find_hot_keys,
    join_children,
    lookup_join,
    flag_hot_keys,
    semi_join_keys,
)
from onefold.operators.numbering import assign_ids
from tests.helpers import row_multiset, executed_plan

ROW_COUNT = 30_000


@pytest.fixture
def rows(spark, settings, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 5) AS key"
    )


def largest_partition_share(df):
    sizes = [
        row["count"]
        for row in df.groupBy(F.spark_partition_id(), F.hash(*df.columns) * 0)
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def collect_hot_keys(df):
    return {
        row.key
        for row in flag_hot_keys(df, ["key"], find_hot_keys(df, ["key"]))
        .filter("_hot")
        .collect()
    }


def test_detects_only_hot_keys(rows):
    assert collect_hot_keys(rows) == {-1}
    assert find_hot_keys(rows, ["nullif(key, -1)"]) is None
    assert find_hot_keys(rows.limit(0), ["key"]) is None


def test_key_above_row_threshold_is_detected_and_distributed_despite_small_share(
    spark, rows
):
    large_df = spark.range(3_000_000, numPartitions=8).selectExpr(
        "id", "if(id % 2500 = 0, -1, id) AS key"
    )
    assert collect_hot_keys(large_df) == {-1}
    result = add_group_aggregates(
        large_df, ["key"], {"size": "count(*)"}, hot=find_hot_keys(large_df, ["key"])
    ).filter("key = -1")
    assert (
        row_multiset(result.select("size")) == {(1200,): 1200}
        and largest_partition_share(result) < 0.15
    )


def test_lookup_join_triggers_aqe_skew_handling_unlike_plain_join(rows, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    lookup_df = rows.groupBy("key").agg(F.min("id").alias("first"))
    assert "skew=true" not in executed_plan(rows.join(lookup_df, "key", "left"))
    assert "skew=true" in executed_plan(lookup_join(rows, lookup_df, ["key"], "left"))


def test_lookup_join_rejects_mismatched_key_types(rows):
    with pytest.raises(TypeError, match="bigint is not int"):
        lookup_join(rows, rows.selectExpr("int(key) AS key"), ["key"])


def test_group_aggregates_match_window_with_balanced_partitions(rows):
    rows = rows.withColumn("key", F.expr("if(id % 3 = 1, NULL, key)"))
    hot_keys = find_hot_keys(rows, ["key"])
    result = add_group_aggregates(rows, ["key"], {"total": "sum(id)"}, hot=hot_keys)
    assert row_multiset(result) == row_multiset(
        rows.selectExpr("*", "if(key IS NULL, NULL, sum(id) OVER (PARTITION BY key))")
    )
    assert largest_partition_share(result) < 0.15


def test_group_sequence_matches_window_with_balanced_partitions(rows):
    hot_keys = find_hot_keys(rows, ["key"])
    result = add_group_sequence(
        rows, ["key"], ["id"], hot=hot_keys, previous=["id"], following=["id"]
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = rows.select(
        "id", *(f.over(window) for f in (F.row_number(), F.lag("id"), F.lead("id")))
    )
    assert row_multiset(
        result.select("id", "position", "previous.id", "following.id")
    ) == row_multiset(expected)
    assert largest_partition_share(result) < 0.15


def test_join_children_matches_left_join_with_balanced_partitions(spark, rows):
    parents = spark.range(-2, ROW_COUNT // 5).toDF("parent")
    with_childless_key_df = rows.union(rows.withColumn("key", F.lit(-2)))
    hot_keys = find_hot_keys(with_childless_key_df, ["key"])
    result = join_children(
        parents, rows, "parent", "key", hot=hot_keys, spread_by=["id"]
    )
    assert row_multiset(result) == row_multiset(
        parents.join(rows, F.expr("parent = key"), "left")
    )
    assert largest_partition_share(result) < 0.15


def test_ids_are_consecutive_regardless_of_input_partitioning(rows):
    sorted_rows = sorted(rows.collect(), key=lambda row: (row.key, row.id))
    for input_df in (rows, rows.repartition(5)):
        numbered_df, last_id = assign_ids(
            input_df, ["key", "id"], after=2**40, column="number"
        )
        assert row_multiset(numbered_df) == row_multiset(
            (*row, number) for number, row in enumerate(sorted_rows, start=2**40 + 1)
        )
        assert (
            last_id == 2**40 + ROW_COUNT and largest_partition_share(numbered_df) < 0.2
        )


def test_semi_join_broadcasts_keys_only_within_size_threshold(rows, monkeypatch):
    keys = rows.filter("id < 100").select("id")
    assert "BroadcastHashJoin" in executed_plan(semi_join_keys(rows, keys))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert "BroadcastHashJoin" not in executed_plan(semi_join_keys(rows, keys))
    assert semi_join_keys(rows, keys).count() == 100
