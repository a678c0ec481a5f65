"""Exact matching, survivorship and master record creation, applied one rule at a time.

Nulls never match, and values are not trimmed or case-folded. A placeholder value can be shared by a very
large number of records and masters, so matching pairs are never enumerated. One side is always aggregated
to a single row per key value before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import materialize_all
from onefold.functions.frames import get_sort_optimized_keys
from onefold.functions.keys import explode_keys
from onefold.operators.joins import lookup_join
from onefold.operators.masking import with_domain_tags
from onefold.operators.numbering import assign_ids
from onefold.specs import RECORD_KEY, Domain, Rule

# Aggregate over a uid's records: the lowest matched master id and the latest timestamp of the records matching it.
BEST_MATCH = "max(if(master_id IS NULL, NULL, struct(-master_id AS negated_id, last_modified_ts)))"

# Predicate over a master joined to its latest matching record (``newest``).
IS_MASTER_OUTDATED = "((newest.last_modified_ts > last_modified_ts) IS TRUE)"


def record_order_expr(domain: Domain, *tiebreakers: str) -> str:
    """Build a sort key expression that orders the latest record first.

    Ties are broken by the ``tiebreakers`` columns and then by the attributes, ascending with nulls last.
    """
    age = "TIMESTAMP_NTZ '1970-01-01' - last_modified_ts"
    attributes = (f"{name} IS NULL, {name}" for name in domain.attribute_names)
    return f"struct({', '.join(['last_modified_ts IS NULL', age, *tiebreakers, *attributes])})"


def latest_record_expr(domain: Domain) -> str:
    """Build an aggregate for the attributes and timestamp of the latest record with a uid, breaking ties by uid."""
    return f"min_by(struct({', '.join(domain.record_values)}), if(uid IS NULL, NULL, {record_order_expr(domain, 'uid')}))"


def survivorship_exprs(
    domain: Domain, is_outdated: str = IS_MASTER_OUTDATED
) -> list[str]:
    """Build expressions that overwrite an outdated master with the non-null values of its ``newest`` record."""
    return [
        f"if({is_outdated}, coalesce(newest.{name}, {name}), {name}) AS {name}"
        for name in domain.record_values
    ]


def get_latest_per_key(records: DataFrame, rule: Rule, domain: Domain) -> DataFrame:
    """Return the latest record for each fully non-null key as ``newest``; see :func:`latest_record_expr`."""
    grouped = records.filter(rule.complete).groupBy(
        *map(F.expr, get_sort_optimized_keys(records, rule.key))
    )
    return grouped.agg(F.expr(f"{latest_record_expr(domain)} AS newest")).select(
        *rule.key, "newest"
    )


def _get_min_master_ids(master: DataFrame, rule: Rule, column: str) -> DataFrame:
    return (
        master.filter(rule.complete)
        .groupBy(*rule.key)
        .agg(F.expr(f"min(id) AS {column}"))
    )


def match(records: DataFrame, master: DataFrame, rule: Rule) -> DataFrame:
    """Add ``master_id`` to each record: the lowest matching master id, or null if there is no match."""
    return lookup_join(
        records, _get_min_master_ids(master, rule, "master_id"), rule.key, "left"
    )


def choose_masters(matched: DataFrame) -> DataFrame:
    """Return the best-match assignment for each uid with at least one matched record."""
    return (
        matched.filter("master_id IS NOT NULL")
        .groupBy("uid")
        .agg(F.expr(f"{BEST_MATCH} AS best"))
        .selectExpr("uid", "-best.negated_id AS master_id", "best.last_modified_ts")
    )


def remove_matched(records: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the records whose uid has no assignment."""
    return lookup_join(records, assignments.select("uid"), ["uid"], "left_anti")


def apply_survivorship(
    master: DataFrame, records: DataFrame, rule: Rule, domain: Domain
) -> DataFrame:
    """Update each master from its latest matching record and add an ``updated`` flag.

    A strictly newer record overwrites the master with its timestamp and non-null attributes. Otherwise the master
    is unchanged, and even its null attributes stay null. One record may update multiple masters.
    """
    passthrough_columns = [
        column for column in master.columns if column not in domain.record_values
    ]
    return (
        lookup_join(master, get_latest_per_key(records, rule, domain), rule.key, "left")
        .selectExpr(
            *passthrough_columns,
            *survivorship_exprs(domain),
            f"{IS_MASTER_OUTDATED} AS updated",
        )
        .select(*master.columns, "updated")
        .transform(with_domain_tags, domain)
    )


def seed_masters(
    records: DataFrame, rule: Rule, domain: Domain, max_id: int
) -> tuple[DataFrame, int]:
    """Create one master per key value from the records eligible for seeding; also return the last id used.

    Each master copies its latest record, including nulls. Ids continue from ``max_id`` in ascending key order.
    """
    seed_records = get_latest_per_key(
        records.filter(rule.seeds_when), rule, domain
    ).select("newest.*")
    return assign_ids(with_domain_tags(seed_records, domain), rule.key, after=max_id)


def match_rules(
    records: DataFrame, master: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the lowest ``master_id`` and the ``master_count`` per source record and matching ``key_no``.

    A master has one value per key, so summing over a uid's distinct key values never double-counts.
    """
    masters_by_key = (
        explode_keys(master, rules, "id")
        .groupBy("key_no", "key")
        .agg(F.min("id").alias("master_id"), F.count("*").alias("master_count"))
    )
    return (
        lookup_join(
            explode_keys(records, rules, *RECORD_KEY).distinct(),
            masters_by_key,
            ["key_no", "key"],
        )
        .groupBy(*RECORD_KEY, "key_no")
        .agg(
            F.min("master_id").alias("master_id"),
            F.sum("master_count").alias("master_count"),
        )
    )


def first_match(
    records: DataFrame, master: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Match each record independently, adding the first matching ``key_no`` and that key's lowest ``master_id``.

    Masters are indexed once and records are never aggregated, so ``records`` may be a streaming DataFrame.
    """
    id_columns = [f"_master_by_{rule.name}" for rule in rules]
    indexes = (
        _get_min_master_ids(master, rule, column)
        for rule, column in zip(rules, id_columns, strict=True)
    )
    matched = records
    for rule, index in zip(rules, materialize_all(*indexes), strict=True):
        matched = lookup_join(matched, index, rule.key, "left")
    key_numbers = (
        F.when(F.isnotnull(column), key_no)
        for key_no, column in enumerate(id_columns, start=1)
    )
    return matched.select(
        *records.columns,
        F.coalesce(*key_numbers).alias("key_no"),
        F.coalesce(*id_columns).alias("master_id"),
    )
