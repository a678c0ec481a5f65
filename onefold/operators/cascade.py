"""The match cascade, which links a batch of records from one source to master records.

A *pass* applies one rule: matching uids are linked and removed from the batch, and the matched masters are
updated with newer values. A *seed* creates masters from unmatched records. For rules 1 to n, the steps are
passes 1 to n, then for each k, seed k followed by passes k to n. Each step depends on keys updated by earlier
steps, so the steps cannot be combined into one join. Two invariants limit the data they process:

* An existing master that shares no key with the batch can never match, because only a match updates a
  master. These masters can be excluded from the cascade.
* After a pass, no remaining record matches any master under that rule. A master only needs to be re-evaluated
  against a rule if it has changed since that pass, and it is pruned once no remaining pass needs it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import run_concurrently, materialize, materialize_with_metrics
from onefold.functions.frames import union_all
from onefold.functions.keys import key_hashes
from onefold.operators.groups import add_group_aggregates
from onefold.operators.joins import find_hot_keys, build_key_set
from onefold.operators.masking import with_domain_tags
from onefold.operators.matching import (
    BEST_MATCH,
    IS_MASTER_OUTDATED,
    latest_record_expr,
    seed_masters,
    survivorship_exprs,
)
from onefold.specs import Domain, Rule

ASSIGNMENT_COLUMNS = ("uid", "master_id", "last_modified_ts", "step_no")

# Grouping key for pool rows: records are grouped by uid and masters by id.
ROW_IDENTITY = "struct(uid, id)"

# Sentinel step numbers for "before the first step" and "never".
STORED_STEP = 0
NO_STEP = -1

# Candidate filtering costs more than it saves unless the master count exceeds both this value and the record count.
SMALL_MASTER_THRESHOLD = 100_000


@dataclass(frozen=True)
class Step:
    """A match pass or a seed step, numbered from 1."""

    number: int
    rule: Rule
    is_seed: bool


@dataclass(frozen=True)
class CascadeResult:
    """The cascade output for one batch. The master DataFrames carry the domain's PII tags.

    Attributes:
        master: The full master table after the cascade.
        changed_masters: The master rows that were inserted or updated.
        assignments: ``uid``, ``master_id``, ``last_modified_ts`` and ``step_no`` of each linked uid.
        unresolved: The records whose uid was not linked.
        versions: Every master version written by a step, with its ``step_no``.
    """

    master: DataFrame
    changed_masters: DataFrame
    assignments: DataFrame
    unresolved: DataFrame
    versions: DataFrame


def build_cascade_steps(rules: Sequence[Rule]) -> list[Step]:
    """Build the ordered steps for the given rules, e.g. twelve steps for three rules or seven for two."""
    order = [(rule, False) for rule in rules]
    for index, rule in enumerate(rules):
        order += [(rule, True), *((pass_rule, False) for pass_rule in rules[index:])]
    return [
        Step(number, rule, is_seed)
        for number, (rule, is_seed) in enumerate(order, start=1)
    ]


def resolve_batch(
    staged: DataFrame,
    master: DataFrame,
    domain: Domain,
    label: str,
    *,
    steps: Sequence[Step] | None = None,
    one_record_per_uid: bool = False,
    reserved_ids: int = 0,
) -> CascadeResult:
    """Run the match cascade on a batch of staged records.

    Args:
        staged: Records from one source, with ``uid``, ``last_modified_ts`` and the attributes. Rows with a
            null uid are ignored.
        master: The master table, with the domain's schema.
        label: The ``last_modified_by`` value for inserted or updated masters.
        steps: Defaults to :func:`build_cascade_steps` for the domain's rules.
        one_record_per_uid: Whether the caller guarantees unique uids, letting each pass skip the shuffle by uid.
        reserved_ids: New masters get ids above this value, even if no existing master still uses it.
    """
    steps = build_cascade_steps(domain.rules) if steps is None else steps
    records = staged.filter("uid IS NOT NULL").selectExpr(
        "bigint(NULL) AS id", "uid", *domain.record_values
    )
    (records, counts), (master_count, max_id) = run_concurrently(
        staged.sparkSession,
        lambda: materialize_with_metrics(records, _pending_count_exprs(domain)),
        lambda: master.selectExpr("count(*)", "coalesce(max(id), 0)").first(),
    )
    candidates, non_candidates = master, []
    if master_count > max(SMALL_MASTER_THRESHOLD, counts["row_count"]):
        ids = _find_candidate_ids(master, records, domain.rules)
        candidates = master.join(ids, "id", "left_semi")
        non_candidates = [master.join(ids, "id", "left_anti")]

    pool = _MatchPool(
        domain, records, counts, one_record_per_uid, last_id=max(max_id, reserved_ids)
    )
    pool.add_masters(candidates, master_count, STORED_STEP)
    for index, step in enumerate(steps):
        if step.is_seed:
            pool.seed(step)
        else:
            pool.run_pass(step, ahead=steps[index + 1 :])

    versions = with_domain_tags(pool.versions(), domain)
    merged = with_domain_tags(
        _apply_master_versions(candidates, versions, domain, label), domain
    )
    return CascadeResult(
        master=union_all([merged.drop("_changed"), *non_candidates]),
        changed_masters=merged.filter("_changed").drop("_changed"),
        assignments=pool.assignments(),
        unresolved=pool.records(),
        versions=versions,
    )


def _find_candidate_ids(
    master: DataFrame, records: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the ids of masters that share a key with any record. Hash collisions only add harmless false positives."""
    record_keys = build_key_set(key_hashes(records, rules))
    master_keys = key_hashes(master, rules, "id")
    return build_key_set(
        master_keys.join(record_keys, "key_hash", "left_semi").select("id")
    )


def _pending_count_exprs(
    domain: Domain, keep_condition: str = "true"
) -> dict[str, str]:
    """Build count expressions over the rows remaining in the pool, used to skip steps with no eligible records."""
    count_exprs = {"row_count": f"count_if({keep_condition})"}
    is_pending = f"{keep_condition} AND uid IS NOT NULL"
    for rule in domain.rules:
        count_exprs[f"complete_{rule.name}"] = (
            f"count_if({is_pending} AND {rule.complete})"
        )
        count_exprs[f"seedable_{rule.name}"] = (
            f"count_if({is_pending} AND {rule.seedable})"
        )
    return count_exprs


def _apply_master_versions(
    master: DataFrame, versions: DataFrame, domain: Domain, label: str
) -> DataFrame:
    """Upsert the latest version of each master and flag those rows as ``_changed``. New masters get column defaults."""
    latest = versions.groupBy("id").agg(
        F.expr(f"max_by(struct({', '.join(domain.record_values)}), step_no) AS _latest")
    )
    is_changed = F.expr("_latest IS NOT NULL")
    is_new = F.expr("_stored IS NULL")
    values = {
        name: F.expr(f"if(_latest IS NULL, {name}, _latest.{name})")
        for name in domain.record_values
    }
    defaults = {
        column.name: F.when(
            is_new, F.lit(column.default).cast(column.data_type)
        ).otherwise(F.col(column.name))
        for column in domain.derived
        if column.default is not None and column.name in master.columns
    }
    audit_cols = {
        "last_modified_by": F.when(is_changed, label).otherwise(
            F.col("last_modified_by")
        )
    }
    merged = master.selectExpr("*", "true AS _stored").join(latest, "id", "full")
    return merged.withColumns({**values, **defaults, **audit_cols}).select(
        *master.columns, is_changed.alias("_changed")
    )


class _MatchPool:
    """Holds unlinked records and their candidate masters in a single DataFrame.

    This lets a pass match records and update masters in one shuffle. Master rows have a null ``uid``, and their
    ``step_no`` is the step that last wrote them. Record rows have a null ``id``.
    """

    def __init__(
        self,
        domain: Domain,
        records: DataFrame,
        counts: dict[str, int],
        one_record_per_uid: bool,
        last_id: int,
    ) -> None:
        self._domain = domain
        self._counts = counts
        self._last_id = last_id
        self._one_record_per_uid = one_record_per_uid
        self._rows = records.selectExpr("*", "int(NULL) AS step_no")
        self._linked = [
            self._rows.limit(0)
            .withColumnRenamed("id", "master_id")
            .selectExpr(*ASSIGNMENT_COLUMNS)
        ]
        self._versions = [self._rows.limit(0).drop("uid")]
        self._hot_uids = (
            None
            if one_record_per_uid
            else find_hot_keys(records, [ROW_IDENTITY], counts["row_count"])
        )
        self._last_change = NO_STEP
        self._last_pass = dict.fromkeys(domain.rules, NO_STEP)

    def records(self) -> DataFrame:
        return self._rows.filter("uid IS NOT NULL").drop("id", "step_no")

    def assignments(self) -> DataFrame:
        linked = union_all(self._linked)
        return linked if self._one_record_per_uid else linked.distinct()

    def versions(self) -> DataFrame:
        return union_all(self._versions)

    def add_masters(
        self, masters: DataFrame, max_row_count: int, step_no: int
    ) -> DataFrame:
        masters = masters.selectExpr(
            "id", *self._domain.record_values, f"{step_no} AS step_no"
        )
        if max_row_count:
            self._rows = union_all([self._rows, masters])
            self._counts["row_count"] += max_row_count
            self._last_change = step_no
        return masters

    def seed(self, step: Step) -> None:
        if self._counts[f"seedable_{step.rule.name}"]:
            prev_last_id = self._last_id
            new_masters, self._last_id = seed_masters(
                self.records(), step.rule, self._domain, prev_last_id
            )
            self._versions.append(
                self.add_masters(new_masters, self._last_id - prev_last_id, step.number)
            )

    def run_pass(self, step: Step, ahead: Sequence[Step]) -> None:
        has_changed_masters = self._last_change > self._last_pass[step.rule]
        self._last_pass[step.rule] = step.number
        if not (has_changed_masters and self._counts[f"complete_{step.rule.name}"]):
            return

        # Keep a master only if it has changed since the last pass of at least one remaining rule.
        cutoff_step = min(
            (self._last_pass[later.rule] for later in ahead if not later.is_seed),
            default=step.number,
        )
        step_no_expr = f"if(updated OR master_id IS NOT NULL, {step.number}, step_no)"
        result = self._share_within_uids(self._match(step.rule)).selectExpr(
            "* EXCEPT (step_no)",
            f"if(uid IS NULL, {step_no_expr} > {cutoff_step}, master_id IS NULL) AS _stays",
            f"{step_no_expr} AS step_no",
        )
        count_exprs = {
            **_pending_count_exprs(self._domain, "_stays"),
            "updates": "count_if(updated)",
        }
        result, self._counts = materialize_with_metrics(result, count_exprs)

        self._rows = result.filter("_stays").drop("_stays", "updated", "master_id")
        self._linked.append(
            result.filter("master_id IS NOT NULL").selectExpr(*ASSIGNMENT_COLUMNS)
        )
        if self._counts["updates"]:
            self._versions.append(
                result.filter("updated").selectExpr(
                    "id", *self._domain.record_values, "step_no"
                )
            )
            self._last_change = step.number

    def _match(self, rule: Rule) -> DataFrame:
        """Assign each record its lowest matching ``master_id`` and apply survivorship rules to each master."""
        hot_keys = find_hot_keys(self._rows, rule.key, self._counts["row_count"])
        aggregates = {
            "_lowest_id": "min(if(uid IS NULL, id, NULL))",
            "newest": latest_record_expr(self._domain),
        }
        with_aggregates = add_group_aggregates(
            self._rows, rule.key, aggregates, hot=hot_keys
        )
        is_outdated = f"uid IS NULL AND {IS_MASTER_OUTDATED}"
        return with_aggregates.selectExpr(
            "id",
            "uid",
            "step_no",
            *survivorship_exprs(self._domain, is_outdated),
            f"{is_outdated} AS updated",
            "if(uid IS NULL, NULL, _lowest_id) AS master_id",
        )

    def _share_within_uids(self, matched: DataFrame) -> DataFrame:
        """Propagate the master id and timestamp of each uid's best match to all of its records."""
        if self._one_record_per_uid:
            return matched
        matched = matched if self._hot_uids is None else materialize(matched)
        keyed = matched.withColumn("_owner", F.expr(ROW_IDENTITY))
        with_best_match = add_group_aggregates(
            keyed, ["_owner"], {"_best": BEST_MATCH}, hot=self._hot_uids
        )
        return with_best_match.selectExpr(
            "* EXCEPT (master_id, last_modified_ts, _owner, _best)",
            "-_best.negated_id AS master_id",
            "if(_best IS NULL, last_modified_ts, _best.last_modified_ts) AS last_modified_ts",
        )
