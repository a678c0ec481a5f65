"""Match key diagnostics: ambiguous matches, hot keys and the effect of data cleaning."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onefold.functions.cleaning import cleaned_attributes
from onefold.functions.frames import create_literal_df, union_all
from onefold.functions.keys import explode_keys
from onefold.operators.matching import match_rules
from onefold.specs import RECORD_KEY, Domain


def ambiguous_matches(
    records: DataFrame, master: DataFrame, domain: Domain
) -> DataFrame:
    """Return source records that match multiple masters, where rule order or a tie-break decides the link.

    ``kind`` is ``keys_disagree`` if the rules resolve to different masters, otherwise ``shared_key``.
    """
    key_no_by_column = {
        f"key{key_no}_master_id": key_no for key_no in range(1, len(domain.rules) + 1)
    }
    return (
        match_rules(records, master, domain.rules)
        .groupBy(*RECORD_KEY)
        .agg(
            F.when(F.min("master_id") != F.max("master_id"), "keys_disagree")
            .when(F.max("master_count") > 1, "shared_key")
            .alias("kind"),
            *(
                F.expr(f"min(if(key_no = {n}, master_id, NULL)) AS {name}")
                for name, n in key_no_by_column.items()
            ),
            F.max("master_count").alias("max_master_count"),
        )
        .filter("kind IS NOT NULL")
    )


def hot_match_keys(
    records: DataFrame, master: DataFrame, domain: Domain, top: int = 20
) -> DataFrame:
    """Return each match key's ``top`` values by source record count, to help detect placeholders.

    ``pair_count`` is the number of record-master pairs the value would produce in a naive join.
    """
    rank_window = Window.partitionBy("key_no").orderBy(F.desc("uid_count"), "key")
    keys_df = union_all(
        [
            explode_keys(records, domain.rules, *RECORD_KEY).distinct(),
            explode_keys(master, domain.rules, "id"),
        ]
    )
    key_exprs = (
        f"string(key.{rule.name}.{column})"
        for rule in domain.rules
        for column in rule.key
    )
    return (
        keys_df.groupBy("key_no", "key")
        .agg(F.count("uid").alias("uid_count"), F.count("id").alias("master_count"))
        .filter("uid_count > 0")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(f"rank_no <= {top}")
        .selectExpr(
            "key_no",
            "rank_no",
            f"concat_ws('|', {', '.join(key_exprs)}) AS key_value",
            "uid_count",
            "master_count",
            "uid_count * master_count AS pair_count",
        )
    )


def cleaned_match_gain(
    records: DataFrame, master: DataFrame, domain: Domain
) -> DataFrame:
    """Count the uids that match a master before and after cleaning both sides, per source and match key."""
    exact_df = match_rules(records, master, domain.rules)
    cleaned_df = match_rules(
        cleaned_attributes(records, domain),
        cleaned_attributes(master, domain),
        domain.rules,
    )
    per_uid_df = (
        union_all(
            [
                exact_df.selectExpr("*", "false AS is_clean"),
                cleaned_df.selectExpr("*", "true AS is_clean"),
            ]
        )
        .groupBy(*RECORD_KEY, "key_no")
        .agg(
            F.expr("bool_or(NOT is_clean) AS before"),
            F.expr("bool_or(is_clean) AS after"),
        )
    )
    source_keys = product(
        (source.id for source in domain.sources), range(1, len(domain.rules) + 1)
    )
    return (
        union_all(
            [
                per_uid_df,
                create_literal_df(
                    records.sparkSession, source_keys, "source_id bigint, key_no int"
                ),
            ]
        )
        .groupBy("source_id", "key_no")
        .agg(
            F.expr("count_if(before) AS exact_uids"),
            F.expr("count_if(after) AS cleaned_uids"),
            F.expr("count_if(after AND NOT before) AS gained_uids"),
            F.expr("count_if(before AND NOT after) AS lost_uids"),
        )
    )
