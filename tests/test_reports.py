"""Tests for report edge cases, using synthetic data."""

from datetime import date, datetime

from onefold import PATIENT
from onefold.functions.frames import create_literal_df
from onefold.reports.activity import appointment_events, episode_events, master_timeline
from onefold.reports.extracts import extract_lag
from onefold.reports.keys import hot_match_keys
from onefold.reports.runs import master_change_feed, rebuild_id_map
from onefold.reports.state import linkage_quality, source_overlap
from tests.helpers import row_multiset, day, make_master_df, make_records_df, make_state


def test_extract_lag_uses_wall_clock_seconds_truncated_toward_zero(spark):
    across_dst_gap = (datetime(2024, 3, 10, 4), datetime(2024, 3, 10, 1))
    future_dated = (datetime(2024, 4, 1), datetime(2024, 4, 1, 0, 0, 1, 900_000))
    schema = "extract_ts timestamp_ntz, last_modified timestamp_ntz"
    lags = extract_lag(
        {
            "notes": create_literal_df(
                spark, [across_dst_gap, future_dated, (day(1), None)], schema
            )
        }
    )
    assert dict(lags.select("month_start", "max_lag").collect()) == {
        date(2024, 3, 1): 3 * 3600,
        date(2024, 4, 1): -1,
    }


def test_hot_match_keys_break_ties_numerically_not_lexicographically(spark):
    records = make_records_df(
        spark, [{"uid": "a", "nhs_number": number} for number in (10, 9, 10, 100)]
    )
    hot_keys = hot_match_keys(
        records, make_master_df(spark, [{"id": 1, "nhs_number": 10}]), PATIENT, top=2
    )
    assert row_multiset(hot_keys) == row_multiset(
        [(1, 1, "9", 1, 0, 0), (1, 2, "10", 1, 1, 1)]
    )


def test_change_feed_ignores_timestamp_only_changes(spark):
    before = [{"id": 1, "first_name": "Ada"}, {"id": 2, "first_name": "Bo"}]
    after = [
        {**before[0], "last_modified_ts": day(2)},
        {"id": 2, "first_name": "bo"},
        {"id": 3, "nhs_number": -4},
    ]
    feed = master_change_feed(
        make_master_df(spark, before), make_master_df(spark, after), PATIENT
    )
    assert row_multiset(feed.drop("master_ts")) == row_multiset(
        [
            (2, "first_name", "update", "Bo", "bo"),
            (3, "nhs_number", "insert", None, "-4"),
        ]
    )


def test_id_map_distinguishes_splits_from_merges(spark):
    id_pairs = [(1, 11), (2, 12), (2, 13), (2, 13), (3, 13), (4, None)]
    old_state, new_state = (
        make_state(
            spark, [], [(1, str(n), pair[side]) for n, pair in enumerate(id_pairs)]
        )
        for side in (0, 1)
    )
    assert row_multiset(
        rebuild_id_map(old_state.links, new_state.links)
    ) == row_multiset(
        [
            (1, 11, 1, "same", True),
            (2, 12, 1, "split", False),
            (2, 13, 2, "mixed", True),
            (3, 13, 1, "merged", True),
        ]
    )


def test_sources_are_listed_in_numeric_order(spark):
    state = make_state(
        spark,
        [{"id": 1}, {"id": 2}],
        [(10, "a", 1), (9, "a", 1), (9, None, 1), (1, "b", 404)],
    )
    assert row_multiset(source_overlap(state)) == row_multiset(
        [("9,10", 1, 3, 1), ("", 1, 0, 0)]
    )


def test_precision_is_null_without_linked_pairs(spark):
    state = make_state(
        spark, [{"id": 1}, {"id": 2}], [(1, "a", 1), (1, "b", 2), (1, "torn", 2)]
    )
    nhs_numbers = [("a", 5), ("a", 99999999999), ("b", 5), ("torn", 5), ("torn", 6)]
    records = make_records_df(
        spark, [{"uid": uid, "nhs_number": number} for uid, number in nhs_numbers]
    )
    assert row_multiset(
        linkage_quality(state, records, PATIENT, "nhs_number")
    ) == row_multiset([(2, 0, 1, 0, None, 0.0)])
