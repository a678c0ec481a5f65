"""Generate candidate record-master pairs and count their attribute agreement patterns.

A pair is a candidate if it matches on all columns of at least one *blocking rule*. Placeholder values are
treated as missing throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.cleaning import plain_text, without_placeholders
from onefold.functions.frames import union_all
from onefold.functions.keys import explode_keys
from onefold.linkage.blocks import join_blocks, size_blocks
from onefold.specs import Domain, Rule

AGREEMENT_LEVELS = ("agree", "differ", "missing")
BLOCK_KEY = ("key_no", "key")

# If a block's smaller side has at most this many rows, enumerating its pairs is cheaper than counting by group size.
MAX_ENUMERATED_BLOCK_ROWS = 16


@dataclass(frozen=True)
class Comparison:
    """Configuration for comparing records with masters.

    Attributes:
        identifier: Attribute used to label a pair as a match or non-match when present on both sides.
        attributes: Attributes available as model features.
        blocking: Blocking attributes. A candidate pair must match on at least two of them.
    """

    identifier: str = "nhs_number"
    attributes: tuple[str, ...] = (
        "first_name",
        "last_name",
        "dob",
        "post_code",
        "email_address",
    )
    blocking: tuple[str, ...] = ("last_name", "dob", "post_code")

    @property
    def blocking_rules(self) -> list[Rule]:
        return [Rule("_and_".join(key), key) for key in combinations(self.blocking, 2)]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.attributes, *self.blocking, self.identifier)))


def candidate_pairs(
    records: DataFrame,
    master: DataFrame,
    domain: Domain,
    comparison: Comparison,
    *extra_columns: str,
) -> DataFrame:
    """Return one row per candidate pair, with the structs ``record`` (with ``uid``) and ``master`` (with ``id``).

    Both structs contain the compared columns, ``extra_columns``, and a ``plain`` struct of the attributes
    normalized to lowercase without whitespace. ``label`` is 1 if the identifiers are equal, 0 if they differ,
    and null if either is missing.
    """
    rules = comparison.blocking_rules
    left = _explode_blocking_keys(
        records, domain, rules, ["uid", *comparison.columns, *extra_columns], "record"
    )
    right = _explode_blocking_keys(
        master, domain, rules, ["id", *comparison.columns, *extra_columns], "master"
    )
    rule_predicates = [
        " AND ".join(f"record.{column} = master.{column}" for column in rule.key)
        for rule in rules
    ]
    label_sql = (
        f"int(record.{comparison.identifier} = master.{comparison.identifier}) AS label"
    )
    # A hash is cheaper to shuffle and sort than the full key. The rule predicates filter out hash collisions below.
    block_key = ("key", "key_no")
    left, right = size_blocks(
        *(df.withColumn("key", F.xxhash64("key")) for df in (left, right)), block_key
    )
    pairs = join_blocks(
        _with_normalized_values(left, "record", comparison),
        _with_normalized_values(right, "master", comparison),
        block_key,
    )
    return pairs.filter(_first_block_predicate(rule_predicates)).selectExpr(
        "record", "master", label_sql
    )


def distinct_candidate_pairs(
    records: DataFrame, master: DataFrame, domain: Domain, comparison: Comparison
) -> DataFrame:
    """Return :func:`candidate_pairs` after deduplicating each side on the compared columns.

    Each group of duplicates keeps its lowest uid or id, and ``copies`` holds its row count.
    """

    def deduplicate(df: DataFrame, id_column: str) -> DataFrame:
        return df.groupBy(*comparison.columns).agg(
            F.min(id_column).alias(id_column), F.count("*").alias("copies")
        )

    return candidate_pairs(
        deduplicate(records, "uid"),
        deduplicate(master, "id"),
        domain,
        comparison,
        "copies",
    )


def agreement_counts(
    records: DataFrame, master: DataFrame, domain: Domain, comparison: Comparison
) -> DataFrame:
    """Return the candidate ``pair_count`` for each observed pattern of agree, differ and missing.

    The identifier is compared like any other attribute. The cost is linear in the row count regardless of block
    size. The sets of columns that are ``present`` on both sides and that are ``equal`` are encoded as bitmasks.
    """
    rules = comparison.blocking_rules
    columns = comparison.columns
    bits = {column: 1 << index for index, column in enumerate(columns)}
    rule_masks = [sum(bits[column] for column in rule.key) for rule in rules]
    left, right = size_blocks(
        _explode_blocking_keys(records, domain, rules, columns, "record"),
        _explode_blocking_keys(master, domain, rules, columns, "master"),
        BLOCK_KEY,
    )

    is_small = f"least(left_size, right_size) <= {MAX_ENUMERATED_BLOCK_ROWS}"
    small_block_counts = join_blocks(
        left.filter(is_small), right.filter(is_small), BLOCK_KEY
    ).selectExpr(
        "key_no",
        f"{_bitmask_sql(bits, 'record.{0} IS NOT NULL AND master.{0} IS NOT NULL')} AS present",
        f"{_bitmask_sql(bits, 'record.{0} = master.{0}')} AS equal",
        "1L AS pairs",
    )
    large_block_counts = _count_large_block_pairs(
        left.filter(f"NOT {is_small}"),
        right.filter(f"NOT {is_small}"),
        bits,
        rule_masks,
    )
    agreements = (
        F.expr(
            f"if(present & {bit} = 0, 'missing', if(equal & {bit} = 0, 'differ', 'agree')) AS {column}"
        )
        for column, bit in bits.items()
    )
    return (
        union_all([small_block_counts, large_block_counts])
        .filter(
            _first_block_predicate([f"equal & {mask} = {mask}" for mask in rule_masks])
        )
        .groupBy(*agreements)
        .agg(F.sum("pairs").alias("pair_count"))
        .filter("pair_count > 0")
    )


def _explode_blocking_keys(
    df: DataFrame,
    domain: Domain,
    rules: Sequence[Rule],
    columns: Sequence[str],
    side: str,
) -> DataFrame:
    return explode_keys(
        without_placeholders(df, domain),
        rules,
        f"struct({', '.join(columns)}) AS {side}",
    )


def _with_normalized_values(
    df: DataFrame, side: str, comparison: Comparison
) -> DataFrame:
    """Add normalized attributes as ``plain``. Normalizing once per row is far cheaper than once per pair."""
    normalized = (
        plain_text(F.expr(f"string({side}.{name})")).alias(name)
        for name in comparison.attributes
    )
    return df.withColumn(side, F.col(side).withField("plain", F.struct(*normalized)))


def _first_block_predicate(rule_predicates: Sequence[str]) -> str:
    """Build a predicate that deduplicates pairs by keeping each only under its first matching blocking rule."""
    return f"key_no = array_position(array({', '.join(rule_predicates)}), true)"


def _bitmask_sql(bits: dict[str, int], predicate_template: str) -> str:
    return " + ".join(
        f"if({predicate_template.format(column)}, {bit}, 0)"
        for column, bit in bits.items()
    )


def _count_large_block_pairs(
    left: DataFrame, right: DataFrame, bits: dict[str, int], rule_masks: list[int]
) -> DataFrame:
    """Return signed ``pairs`` counts that sum to the number of pairs matching on exactly the ``equal`` columns.

    The number of pairs matching on *at least* a given set of columns is a sum of products of group sizes.
    Inclusion-exclusion over the column subsets converts that to the number matching on *exactly* that set.
    """
    rule_mask = f"element_at(array({', '.join(map(str, rule_masks))}), key_no)"

    def explode_submasks_sql(upper_mask: str) -> str:
        all_masks = f"sequence(0, {sum(bits.values())})"
        return f"explode(filter({all_masks}, s -> s & {rule_mask} = {rule_mask} AND s & {upper_mask} = s))"

    def count_group_rows(df: DataFrame, side: str) -> DataFrame:
        values = ", ".join(
            f"if(at_least & {bit} = 0, NULL, {side}.{column})"
            for column, bit in bits.items()
        )
        return (
            df.selectExpr(
                "*",
                f"{_bitmask_sql(bits, side + '.{0} IS NOT NULL')} AS {side}_present",
            )
            .selectExpr("*", f"{explode_submasks_sql(f'{side}_present')} AS at_least")
            .groupBy(
                "key_no",
                "at_least",
                F.expr(f"struct({values}) AS values"),
                f"{side}_present",
            )
            .agg(F.count("*").alias(f"{side}_rows"))
        )

    return (
        count_group_rows(left, "record")
        .join(count_group_rows(right, "master"), ["key_no", "at_least", "values"])
        .groupBy(
            "key_no", "at_least", F.expr("record_present & master_present AS present")
        )
        .agg(F.expr("sum(record_rows * master_rows) AS pairs"))
        .selectExpr("*", f"{explode_submasks_sql('at_least')} AS equal")
        .selectExpr(
            "key_no",
            "present",
            "equal",
            "if(bit_count(at_least ^ equal) & 1 = 0, pairs, -pairs) AS pairs",
        )
    )
