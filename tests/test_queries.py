"""Validate each built-in query on the sample tables against reference SQL or a brute-force implementation."""

import importlib
import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pytest

from onefold.cli import get_queries_by_name
from onefold.queries import extracts, linkage, linkage_sql, quality, runs
from onefold.queries.workspace_sql import INPUTS
from tests import brute_force
from tests.helpers import assert_equals_sql, row_multiset

QUERIES = get_queries_by_name()
SQL = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}


def fetch_dicts(duck, sql):
    result = duck.execute(sql)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


@pytest.fixture(scope="module")
def records(duck):
    return fetch_dicts(duck, f"{INPUTS} SELECT * FROM records")


@pytest.fixture(scope="module")
def key_values(records):
    """Group complete match key values, including duplicates, by source ID (0 for all sources) and key number."""
    values = defaultdict(list)
    for record in records:
        for key_no, columns in brute_force.KEYS.items():
            if key := brute_force.key_of(record, columns):
                values[record["source_id"], int(key_no)].append(key)
                values[0, int(key_no)].append(key)
    return values


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because each leaves most cores idle on small tables."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    yield {name: pool.submit(QUERIES[name], spark, data_dir) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL[name]])
def test_query_matches_reference_sql(started, duck, name):
    result = started[name].result()
    assert_equals_sql(result, duck, SQL[name])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


def test_queries_without_reference_sql_have_dedicated_tests():
    test_names = [name for name in globals() if name.startswith("test_")]
    untested = [
        n
        for n in QUERIES
        if not SQL[n] and not any(test.startswith(f"test_{n}_") for test in test_names)
    ]
    assert untested == []


def test_resolve_until_stable_matches_repeated_brute_force_runs(
    spark, data_dir, records
):
    input_records = [record for record in records if record["source_id"] != 3]
    masters, links, first_linked_run = [], {}, {}
    for run_no in range(1, len(input_records)):
        brute_force.run(input_records, masters, links)
        newly_linked = [
            key
            for key, (master_id, _) in links.items()
            if master_id and key not in first_linked_run
        ]
        first_linked_run.update(dict.fromkeys(newly_linked, run_no))
        if not newly_linked:
            break
    master_values = {
        m["id"]: (m["nhs_number"], m["last_modified_ts"]) for m in masters
    } | {None: (None, None)}
    expected = [
        (*key, master_id, first_linked_run.get(key), *master_values[master_id])
        for key, (master_id, _) in links.items()
    ]
    assert row_multiset(runs.resolve_until_stable(spark, data_dir)) == row_multiset(
        expected
    )


def test_approx_key_counts_are_within_tolerance(spark, data_dir, key_values):
    rows = quality.approx_key_counts(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (source, key) for source in range(4) for key in (1, 2, 3)
    ]
    for row in rows:
        values = key_values[row.source_id, row.key_no]
        assert row.complete_records == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.03)


def test_approx_source_overlap_is_within_tolerance(spark, data_dir, key_values):
    rows = quality.approx_source_overlap(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (*pair, key) for pair in combinations((1, 2, 3), 2) for key in (1, 2, 3)
    ]
    for row in rows:
        keys_a = set(key_values[row.source_a, row.key_no])
        keys_b = set(key_values[row.source_b, row.key_no])
        assert row.union_estimate == pytest.approx(len(keys_a | keys_b), rel=0.03)
        assert row.shared_estimate == pytest.approx(
            len(keys_a & keys_b), abs=0.03 * min(len(keys_a), len(keys_b))
        )


def test_approx_extract_lag_percentiles_are_within_rank_tolerance(
    spark, data_dir, duck
):
    lags = defaultdict(list)
    for table in ("patient", "appointment", "assessment"):
        for extract_ts, modified_ts in duck.execute(
            f"SELECT extract_ts, last_modified FROM {table}"
        ).fetchall():
            if extract_ts and modified_ts:
                lags[table, extract_ts.date().replace(day=1)].append(
                    int((extract_ts - modified_ts).total_seconds())
                )
    rows = extracts.approx_extract_lag(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(lags)
    for row in rows:
        sorted_lags = sorted(lags[row.table_name, row.month_start])
        assert (row.row_count, row.max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, estimate in (
            (0.5, row.p50_lag),
            (0.9, row.p90_lag),
            (0.99, row.p99_lag),
        ):
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_lags)), 1)
            assert (
                estimate
                in sorted_lags[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(sorted_lags))
                ]
            )


def test_similar_masters_has_no_false_positives_and_high_recall(spark, data_dir, duck):
    predicted_pairs = row_multiset(linkage.similar_masters(spark, data_dir))
    true_pairs = row_multiset(duck.execute(linkage_sql.ALL_SIMILAR_MASTERS).fetchall())
    assert not predicted_pairs - true_pairs
    assert len(true_pairs - predicted_pairs) <= max(1, 0.05 * len(true_pairs))


def test_learned_match_scores_have_high_auc_on_held_out_pairs(spark, data_dir, duck):
    rows = linkage.learned_match_scores(spark, data_dir).collect()
    pairs = duck.execute(linkage_sql.CANDIDATE_PAIRS).fetchall()
    assert row_multiset(row[:4] for row in rows) == row_multiset(
        (*pair[:3], int(pair[0]) % 5 == 0) for pair in pairs
    )
    assert all(0 <= row.score <= 1 for row in rows)

    matches, non_matches = (
        Counter(r.score for r in rows if r.held_out and r.label == label)
        for label in (1, 0)
    )
    u_statistic = sum(
        matches[a] * non_matches[b] * ((a > b) + (a == b) / 2)
        for a in matches
        for b in non_matches
    )
    assert u_statistic / (matches.total() * non_matches.total()) >= 0.95


def test_unsupervised_match_model_matches_reference_em_fit(spark, data_dir, duck):
    pattern_counts = Counter(
        pair[3:] for pair in duck.execute(linkage_sql.CANDIDATE_PAIRS).fetchall()
    )
    match_prior = 0.5
    m_probs = [{"agree": 0.8, "differ": 0.1, "missing": 0.1}] * 5
    u_probs = [{"agree": 0.3, "differ": 0.6, "missing": 0.1}] * 5

    def compute_posterior(pattern):
        match = match_prior * math.prod(
            probs[value] for probs, value in zip(m_probs, pattern, strict=True)
        )
        non_match = (1 - match_prior) * math.prod(
            probs[value] for probs, value in zip(u_probs, pattern, strict=True)
        )
        return match / (match + non_match)

    def estimate_probabilities(weights):
        total = sum(weights.values()) + 3
        return [
            {
                v: (sum(w for p, w in weights.items() if p[index] == v) + 1) / total
                for v in m_probs[0]
            }
            for index in range(5)
        ]

    for _ in range(20):
        match_weights = {
            pattern: count * compute_posterior(pattern)
            for pattern, count in pattern_counts.items()
        }
        non_match_weights = {
            pattern: count - match_weights[pattern]
            for pattern, count in pattern_counts.items()
        }
        match_prior = (sum(match_weights.values()) + 1) / (pattern_counts.total() + 2)
        m_probs, u_probs = estimate_probabilities(
            match_weights
        ), estimate_probabilities(non_match_weights)

    rows = linkage.unsupervised_match_model(spark, data_dir).collect()
    assert {row[:5]: row.pair_count for row in rows} == pattern_counts
    assert [row.match_probability for row in rows] == pytest.approx(
        [compute_posterior(row[:5]) for row in rows], rel=1e-9
    )


def test_probabilistic_resolution_returns_one_decision_per_staged_uid(spark, data_dir):
    rows = linkage.probabilistic_resolution(spark, data_dir).collect()
    assert len({(row.source_id, row.uid) for row in rows}) == len(rows)
    assert {"exact", "scored", "doubtful", "founded"} <= {row.decision for row in rows}
    for row in rows:
        assert (row.master_id is None) == (row.decision in ("doubtful", "unresolved"))
        assert (row.score is not None) == (row.decision in ("scored", "doubtful"))
        if row.decision == "scored":
            assert row.master_id == row.candidate_id and row.score >= 0.95
